"""Message signatures: mask the volatile parts of an error message.

Two failures that differ only by an id, an address or a number are one problem.
``signature`` lower-cases a message, then rewrites it with the rules below,
in this order, each replacing every non-overlapping match from left to right.
The whole chain is one nested Spark expression, so it runs inside the
executors' generated code with no Python round trip.

All patterns run with ``(?U)`` so that ``\\b``, ``\\d``, ``\\w`` and ``\\s`` are
Unicode-aware. ``\\s`` is widened with U+001C..U+001F, which the report also
counts as whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from failscope.functions.text import WHITESPACE_CLASS

_S = f"[{WHITESPACE_CLASS}]"

# Masking rules as (name, pattern, replacement), applied in this order to
# lower-cased text. The patterns must stay exactly as they are: the order and
# looseness of the masks decide which messages share a signature.
MASK_RULES = (
    (
        "project_token",
        rf"\bproject{_S}*[:=]?{_S}*(?:\"[^\"]+\"|'[^']+'|[a-z0-9][\w\-.]{{2,}})",
        "project <project>",
    ),
    ("e2e_token", r"\be2e_[a-z0-9_]{4,}\b", "<project>"),
    ("project_name", rf"\bproject{_S}+[a-z0-9_]{{4,}}\b", "project <project>"),
    (
        "uuid",
        r"\b[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\b",
        "<uuid>",
    ),
    ("ip", r"\b\d{1,3}(?:\.\d{1,3}){3}\b", "<ip>"),
    ("number", r"\b\d+\b", "<num>"),
    ("hex", r"\b[0-9a-f]{8,}\b", "<hex>"),
    ("quoted", "\"[^\"\\n]{4,}\"|'[^'\\n]{4,}'", "<str>"),
)


def mask(c: Column, rule: str) -> Column:
    """Apply one named masking rule to an already lower-cased column."""
    for name, pattern, replacement in MASK_RULES:
        if name == rule:
            return F.regexp_replace(c, "(?U)" + pattern, replacement)
    raise KeyError(rule)


def unescape_backslashes(c: Column) -> Column:
    """Each pair of backslashes becomes one, in a single left-to-right pass."""
    return F.replace(c, F.lit("\\\\"), F.lit("\\"))


def collapse_whitespace(c: Column) -> Column:
    """Runs of whitespace become one space; the ends are stripped."""
    return F.trim(F.regexp_replace(c, f"(?U){_S}+", " "))


def signature(c: Column | str) -> Column:
    """The stable signature of a message column; null messages give ``''``."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.lower(F.coalesce(c, F.lit("")))
    for name, _, _ in MASK_RULES:
        out = mask(out, name)
    return collapse_whitespace(unescape_backslashes(out))

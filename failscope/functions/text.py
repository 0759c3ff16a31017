"""Column functions for raw report cells: missing-value words and blank text.

Exports of test results spell a missing cell in many ways. The report treats a
cell that equals one of the words below exactly (case and surrounding spaces
matter) as null, and a message with no visible character as absent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value words of the common CSV readers, compared exactly.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Whitespace as the report sees it: Unicode white space plus the four
# information separators U+001C..U+001F.
WHITESPACE_CLASS = r"\s\x1c-\x1f"

# Statuses a failing execution carries, matched exactly.
FAILING_STATUSES = ("FAILED", "UNSTABLE")

# Statuses a healthy export uses, in their exact spelling.
KNOWN_STATUSES = ("PASSED", "FAILED", "UNSTABLE", "SKIPPED", "INCONCLUSIVE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """The cell, or null when it equals a missing-value word.

    For a column name the expression is parsed from one SQL string, which
    keeps building large plans cheap on the Python side.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN ({sql_null_words()}) THEN NULL ELSE {name} END")
    return F.when(~c.isin(*NULL_TOKENS), c)


def has_text(c: Column | str) -> Column:
    """True when the cell holds at least one non-whitespace character."""
    return F.coalesce(_col(c).rlike(f"(?U)[^{WHITESPACE_CLASS}]"), F.lit(False))


def message_value(c: Column | str) -> Column:
    """The raw message if it counts as a message, else null.

    A message is a cell that is not null, not a missing-value word and holds a
    visible character. The kept text is not trimmed.
    """
    c = null_if_token(c)
    return F.when(has_text(c), c)


def is_failing(status: Column | str) -> Column:
    """True exactly for the statuses the report keeps (``FAILED``, ``UNSTABLE``)."""
    return F.coalesce(_col(status).isin(*FAILING_STATUSES), F.lit(False))


def sql_null_words() -> str:
    """The missing-value words as an SQL list literal."""
    return ", ".join("'" + w.replace("'", "''") + "'" for w in NULL_TOKENS)


# A character that is not whitespace, as an RE2 class (for SQL engines whose
# shorthand classes are ASCII-only): Unicode separators, the ASCII controls
# \t..\r, U+0085 and U+001C..U+001F are whitespace.
SQL_VISIBLE_CHAR = r"[^\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]"

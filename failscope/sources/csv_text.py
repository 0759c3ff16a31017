"""Parse CSV exports held as text, one whole file per row, with Spark expressions.

The exports follow the common CSV dialect: a header line of names, then
records; fields split on commas; a double-quoted field may hold commas, line
breaks and doubled quotes (one quote each); records end at LF or CR LF
outside quotes; empty lines are not records.

Parsing is a chain of ``regexp_extract_all`` and higher-order array functions
on each file's text, so it runs inside the executors' JVMs, one row per file
and no shuffle. The patterns use possessive quantifiers, which never
backtrack, so their cost is linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failscope.functions.text import null_if_token

# A record: fields up to a line feed. Only a quote at the start of a field opens a quoted
# field, which may span lines; any other quote, and one that is never closed, is plain text.
_RECORD_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'
RECORD_PATTERN = rf"({_RECORD_FIELD}(?:,{_RECORD_FIELD})*+)\n"

# A field, preceded by the comma that the parser puts before every field: a
# quoted field (doubled quotes inside) with what follows it up to a comma or the
# end, or else any run of non-comma characters.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
# The quoted part of a field and the text behind it.
QUOTED_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'

# Header names the report job binds to its roles, and the columns it reads.
EXPORT_COLUMNS = (
    ("test_suite", "TEST_SUITE"),
    ("test_name", "TEST NAME"),
    ("execution_result", "EXECUTION RESULT"),
    ("failure_message_1", "FAILURE MESSAGE 1"),
    ("failure_message_2", "FAILURE MESSAGE 2"),
    ("duration_ms", "DURATION (ms)"),
    ("agent_host", "AGENT"),
)
REQUIRED_COLUMNS = ("TEST_SUITE", "EXECUTION RESULT")
MESSAGE_COLUMNS = ("FAILURE MESSAGE 1", "FAILURE MESSAGE 2")


def records(body: Column) -> Column:
    """The non-empty records (header included) of a CSV text, line ends removed."""
    raw = F.regexp_extract_all(F.concat(F.coalesce(body, F.lit("")), F.lit("\n")), F.lit(RECORD_PATTERN), 1)
    stripped = F.transform(raw, lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.filter(stripped, lambda r: r != "")


def unquote(field: Column) -> Column:
    """A field's value: the quotes around it removed and doubled quotes inside halved."""
    inner = F.replace(F.regexp_extract(field, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    value = F.concat(inner, F.regexp_extract(field, QUOTED_PATTERN, 2))
    return F.when(field.rlike(QUOTED_PATTERN), value).otherwise(field)


def fields(record: Column) -> Column:
    """The values of one record, in order, as raw text."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def parse_files(files: DataFrame, body: str = "body") -> DataFrame:
    """Split each file into its header and its records' fields.

    Adds ``header`` (array of names, null for a file with no header line) and
    ``rows`` (array of field arrays, in file order). Drops ``body``.
    """
    recs = files.withColumn("_recs", records(F.col(body))).drop(body)
    has_header = F.size("_recs") > 0
    return recs.select(
        *[c for c in recs.columns if c != "_recs"],
        F.when(has_header, fields(F.element_at("_recs", 1))).alias("header"),
        F.when(
            has_header,
            F.transform(F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))), fields),
        )
        .otherwise(F.array().cast("array<array<string>>"))
        .alias("rows"),
    )


def _has(name: str) -> Column:
    return F.coalesce(F.array_contains("header", F.lit(name)), F.lit(False))


def has_roles() -> Column:
    """True when a parsed file's header names both the suite and the status column."""
    return _has(REQUIRED_COLUMNS[0]) & _has(REQUIRED_COLUMNS[1])


def file_checks(parsed: DataFrame, keep_arrays: bool = False) -> DataFrame:
    """Per file: the outcome of the report job's input checks and record counts.

    Outcomes, first that holds: ``empty_file``, ``missing_required``,
    ``no_message_columns``, ``header_only``, ``no_failures``, ``ok``. With
    ``keep_arrays`` the parsed ``header`` and ``rows`` stay, so records can be
    expanded from the same projection without parsing the file again.
    """
    n_header = F.size("header")
    kept = F.filter("rows", lambda r: F.size(r) <= n_header)
    status_at = F.array_position("header", F.lit("EXECUTION RESULT")).cast("int")
    failing = F.filter(
        kept,
        lambda r: F.coalesce(
            F.when(status_at > 0, F.try_element_at(r, status_at)).isin("FAILED", "UNSTABLE"), F.lit(False)
        ),
    )
    empty = F.col("header").isNull()
    missing_required = ~has_roles()
    outcome = (
        F.when(empty, "empty_file")
        .when(missing_required, "missing_required")
        .when(~(_has(MESSAGE_COLUMNS[0]) | _has(MESSAGE_COLUMNS[1])), "no_message_columns")
        .when(F.size("rows") == 0, "header_only")
        .when(F.size(failing) == 0, "no_failures")
        .otherwise("ok")
    )
    checked = [*REQUIRED_COLUMNS, *MESSAGE_COLUMNS]
    missing = F.filter(
        F.array(*[F.lit(c) for c in checked]),
        lambda c: ~F.coalesce(F.array_contains("header", c), F.lit(False)),
    )
    counted = ~(empty | missing_required)
    zero = F.lit(0).cast("long")
    arrays = ["header", "rows"] if keep_arrays else []
    return parsed.select(
        *[c for c in parsed.columns if c not in ("header", "rows")],
        *arrays,
        outcome.alias("outcome"),
        missing.alias("missing_columns"),
        F.when(counted, F.size(kept)).otherwise(zero).cast("long").alias("kept_records"),
        F.when(counted, F.size("rows") - F.size(kept)).otherwise(zero).cast("long").alias("skipped_records"),
        F.when(counted, F.size(failing)).otherwise(zero).cast("long").alias("failing_records"),
    )


def record_rows(parsed: DataFrame, keep: list[str], when: Column | None = None) -> DataFrame:
    """One row per record: ``keep`` columns, ``record_no`` (1-based, every record
    counted), ``fields``, ``field_count`` and ``header_fields``.

    Only files with a header line, and for which ``when`` holds, are expanded.
    The choice is made inside the generator rather than by a filter, so the
    optimizer never copies the parsing expressions into a predicate.
    """
    cond = F.col("header").isNotNull()
    if when is not None:
        cond = cond & F.coalesce(when, F.lit(False))
    rows = F.when(cond, F.col("rows")).otherwise(F.array().cast("array<array<string>>"))
    exploded = parsed.select(*keep, "header", F.posexplode(rows).alias("_pos", "fields"))
    return exploded.select(
        *keep,
        "header",
        (F.col("_pos") + 1).cast("long").alias("record_no"),
        "fields",
        F.size("fields").cast("int").alias("field_count"),
        F.size("header").cast("int").alias("header_fields"),
    )


def bind_columns(recs: DataFrame, keep: list[str], columns) -> DataFrame:
    """Kept records bound to named header columns: ``columns`` is a sequence of
    (output name, header name). Absent columns and missing trailing fields are
    null; empty fields and missing-value words are null; text is not stripped."""
    kept = recs.filter(F.col("field_count") <= F.col("header_fields"))
    cols = []
    for out, name in columns:
        at = F.array_position("header", F.lit(name)).cast("int")
        value = F.when(at > 0, F.try_element_at("fields", at))
        cols.append(null_if_token(value).alias(out))
    return kept.select(*keep, "record_no", *cols)


def bind_export_columns(recs: DataFrame, keep: list[str]) -> DataFrame:
    """Kept records (no more fields than the header) bound to the report's columns.

    A column absent from the header, or a trailing field the record lacks, is
    null; empty fields and missing-value words are null; text is not stripped.
    """
    return bind_columns(recs, keep, EXPORT_COLUMNS)

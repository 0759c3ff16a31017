"""CSV files of any size, read by many tasks at once.

Spark deals a large file out to tasks in ranges of lines, but a quoted field may hold line breaks,
so a line alone doesn't tell whether it begins a record. That takes two passes:

1. Every task scans its ranges for both cases, that a range begins outside of quotes or inside,
   and reports how it ends in each case, with the number of records that begin in it.
2. From these reports, one for each range, the driver settles how every range really begins. The
   tasks then put records together and store them with the cells that were asked for.

Records are the same as those of ``csv_text``, which parses files held in a column.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from failscope.functions.text import null_if_token
from failscope.session import work_folder
from failscope.sources import csv_text

# Parts of a line. A field in quotes may have text behind the closing quote.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+)?,)*+'
# A line that begins outside of quotes leaves a quoted field open; the same for one that begins inside.
OPENS = rf'\A{_FIELDS}"{_QUOTED}\z'
STAYS_OPEN = rf'\A{_QUOTED}(?:\z|"[^,]*+,{_FIELDS}"{_QUOTED}\z)'

TASK_LINES = 200_000
BLOCK_RECORDS = 1_000

REPORT_SQL = (
    "file string, start long, header string, header_line string, texts long, "
    "cases array<struct<open:boolean,last:long,records:long,after:long>>"
)
RECORD_SQL = "file string, start long, layout int, record_no long, cut boolean, record string"
_CASE = pa.struct([("open", pa.bool_()), ("last", pa.int64()), ("records", pa.int64()), ("after", pa.int64())])
_REPORT = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("header", pa.string()), ("header_line", pa.string())]
    + [("texts", pa.int64()), ("cases", pa.list_(_CASE))]
)
_RECORD = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("layout", pa.int32()), ("record_no", pa.int64())]
    + [("cut", pa.bool_()), ("record", pa.string())]
)


def open_after(opens: np.ndarray, stays: np.ndarray, begin: bool) -> np.ndarray:
    """Whether a quoted field is open after each line, if it is `begin` before the first."""
    place = np.arange(len(opens))
    settled = np.maximum.accumulate(np.where(opens == stays, place, -1))  # last line that ends alike in both cases
    turns = np.cumsum(opens & ~stays)  # a line that ends the other way than it begins
    since = turns - np.where(settled >= 0, turns[settled], 0)
    return np.where(settled >= 0, opens[settled], begin) ^ (since % 2 == 1)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Batches cut where a new range begins, with the range's file and start."""
    for batch in batches:
        starts, files = batch["start"].to_numpy(), batch["file"].dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(starts)]):
            if a < b:
                yield (batch["file"][a].as_py(), int(starts[a])), batch.slice(a, b - a)


def _flags(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(batch[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays", "blank"))


class _Report:
    """What one range tells of itself while its lines pass by."""

    def __init__(self) -> None:
        self.lines = self.texts = 0
        self.header: list[str] = []
        self.header_ends = False
        self.cases = [{"open": begin, "last": -1, "records": 0, "after": 0} for begin in (False, True)]

    def add(self, batch: pa.RecordBatch) -> None:
        opens, stays, blank = _flags(batch)
        for case in self.cases:
            after = open_after(opens, stays, case["open"])
            begins = np.flatnonzero(~np.concatenate(([case["open"]], after[:-1])))
            if len(begins):
                case["last"], case["after"] = self.lines + int(begins[-1]), 0
                case["records"] += int(np.count_nonzero(~blank[begins]))
            behind = int(begins[-1]) + 1 if len(begins) else 0
            case["after"] += int(np.count_nonzero(~blank[behind:]))
            case["open"] = bool(after[-1])
            if case is self.cases[0] and not self.header_ends:
                self._find_header(batch["value"], after, blank)
        self.lines += len(blank)
        self.texts += int(np.count_nonzero(~blank))

    def _find_header(self, lines: pa.Array, after: np.ndarray, blank: np.ndarray) -> None:
        """The first record that isn't empty, from a range that begins outside of quotes."""
        first = 0 if self.header else int(np.argmax(~blank)) if not blank.all() else len(blank)
        closed = np.flatnonzero(~after[first:])
        end = first + int(closed[0]) + 1 if len(closed) else len(blank)
        self.header += lines[first:end].to_pylist()
        self.header_ends = bool(len(closed)) and first < len(blank)

    def row(self, file: str, start: int) -> pa.RecordBatch:
        known = start == 0 and bool(self.header)
        line = self.header[0] if known else None
        header = "\n".join(self.header) if known and self.header_ends else None
        values = [file, start, header, line, self.texts, self.cases]
        return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, _REPORT)], schema=_REPORT)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, report = None, None
    for key, batch in _ranges(batches):
        if key != current:
            if report:
                yield report.row(*current)
            current, report = key, _Report()
        report.add(batch)
    if report:
        yield report.row(*current)


@dataclass
class _Start:
    """How a range begins: inside of quotes or not, with the number of the next record, and from which
    line on every line is a record, as behind a quote that is never closed."""

    open: bool
    record_no: int
    plain_from: int | None = None
    cut: bool = False  # the last record goes on in the next range
    layout: int = 0


def settle(reports: Sequence) -> tuple[str | None, list[_Start]]:
    """A file's header and how its ranges begin, from their reports in file order."""
    starts, is_open, number = [], False, 0
    for report in reports:
        starts.append(_Start(is_open, number))
        case = report["cases"][is_open]
        is_open, number = case["open"], number + case["records"]
        starts[-1].cut = is_open
    header = reports[0]["header"]
    if is_open:
        # The last quote is never closed, so it is plain text and every line behind it is a record.
        at = max(i for i, (r, s) in enumerate(zip(reports, starts)) if r["cases"][s.open]["last"] >= 0)
        case = reports[at]["cases"][starts[at].open]
        starts[at].plain_from, starts[at].cut = case["last"] + 1, False
        number = starts[at].record_no + case["records"] + case["after"]
        for i in range(at + 1, len(starts)):
            starts[i] = _Start(False, number, plain_from=0)
            number += reports[i]["texts"]
        if at == 0 and starts[0].record_no + case["records"] == 1:
            header = reports[0]["header_line"]
    return header, starts


def _records(batches: Iterator[pa.RecordBatch], starts: dict[tuple[str, int], _Start]) -> Iterator[pa.RecordBatch]:
    """The records of one task's ranges; those that a range's end cuts come in parts."""
    current, rest = None, []

    def packed(records: list[str], first: int, cut: bool) -> pa.RecordBatch:
        n = len(records)
        values = [[current[0]] * n, [current[1]] * n, [start.layout] * n, range(first, first + n), [cut] * n, records]
        return pa.record_batch([pa.array(v, f.type) for v, f in zip(values, _RECORD)], schema=_RECORD)

    def ended() -> Iterator[pa.RecordBatch]:
        """The last record of a range."""
        if rest:
            yield packed(["\n".join(rest)], number - 1, start.cut or not begun)

    for key, batch in _ranges(batches):
        if key != current:
            if current:
                yield from ended()
            if key not in starts:
                raise RuntimeError(f"{key[0]} was dealt out differently when it was read again; run the job again")
            current, start, rest, lines = key, starts[key], [], 0
            is_open, number, begun = start.open, start.record_no, False
        opens, stays, blank = _flags(batch)
        after = open_after(opens, stays, is_open)
        begins = ~np.concatenate(([is_open], after[:-1]))
        if start.plain_from is not None:
            begins[max(0, start.plain_from - lines) :] = True
        is_open, lines = bool(after[-1]), lines + len(blank)
        text = batch["value"].to_pylist()
        at = np.flatnonzero(begins).tolist()
        rest += text[: at[0]] if at else text
        if not at:
            continue
        if rest:
            yield packed(["\n".join(rest)], number - 1, not begun)
        whole = [text[a] if b - a == 1 else "\n".join(text[a:b]) for a, b in zip(at, at[1:]) if b - a > 1 or not blank[a]]
        if whole:
            yield packed(whole, number, False)
        number, begun = number + len(whole), True
        rest = text[at[-1] :] if len(text) - at[-1] > 1 or not blank[at[-1]] else []
        number += bool(rest)
    if current:
        yield from ended()


@contextmanager
def _same_ranges(spark: SparkSession) -> Iterator[None]:
    """Deal files out alike in every query, also if executors come or go in between."""
    key = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(key, None)
    spark.conf.set(key, before or spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(key, before) if before else spark.conf.unset(key)


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    raw = spark.read.option("lineSep", "\n").text(list(paths))
    return raw.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").rlike(OPENS).alias("opens"),
        F.col("value").rlike(STAYS_OPEN).alias("stays"),
        F.col("value").isin("", "\r").alias("blank"),
    )


@dataclass(frozen=True)
class CsvFiles:
    """CSV files whose ranges are settled: each file's header, or null if it has none.

    ``lines`` counts the lines of all files that aren't empty, so there are no more records than that.
    """

    paths: tuple[str, ...]
    headers: dict[str, tuple[str, ...] | None]
    starts: dict[tuple[str, int], _Start]
    lines: int


def scan_files(spark: SparkSession, paths: Sequence[str]) -> CsvFiles:
    """First pass: find each file's header and where its records begin.

    The driver holds one entry for each range, that is one for each `spark.sql.files.maxPartitionBytes`
    of input. A header has to end in the file's first range.
    """
    # Empty files have no lines, so they are taken from the listing, which names local files by three slashes.
    listed = spark.read.text(list(paths)).inputFiles()
    reports: dict[str, list] = {re.sub(r"^(\w+):///", r"\1:/", file): [] for file in listed}
    with _same_ranges(spark):
        lines = _lines(spark, paths)
        # Only a file's first range can hold its header.
        short = lines.withColumn("value", F.when(F.col("start") == 0, F.col("value")))
        for row in short.mapInArrow(_report, REPORT_SQL).collect():
            reports[row["file"]].append(row)
    starts, texts = {}, {}
    for file, own in reports.items():
        own.sort(key=lambda row: row["start"])
        texts[file], settled = settle(own) if own else (None, [])
        starts |= {(file, row["start"]): start for row, start in zip(own, settled)}
    named = [(file, text) for file, text in texts.items() if text is not None]
    header = F.regexp_replace("text", r"\r\z", "")
    rows = spark.createDataFrame(named, "file string, text string").select("file", csv_text.fields(header).alias("names"))
    headers = dict.fromkeys(reports) | {row["file"]: tuple(row["names"]) for row in rows.collect()}
    layouts = {names: n for n, names in enumerate(sorted(set(headers.values()) - {None}))}
    for (file, _), start in starts.items():
        start.layout = layouts.get(headers[file], -1)
    return CsvFiles(tuple(paths), headers, starts, sum(row["texts"] for own in reports.values() for row in own))


def _by_layout(values: Sequence[int]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col("layout") + 1)


def load_records(spark: SparkSession, files: CsvFiles, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Second pass: store all records once, and return the kept and the rejected ones.

    Kept: ``file_name``, ``record_no`` and the named columns, each taken from where the file's own
    header has it, null where the header lacks it. Missing trailing fields, empty fields and
    missing-value words are null. Rejected, for more fields than the header: ``file_name``,
    ``record_no`` and ``fields``. Records count from 1 in each file, rejected ones included.

    Kept records are dealt out evenly, at most about ``TASK_LINES`` to a task: stored records are
    so much smaller than their texts that tasks cut by file size would hold ever more of them.
    """
    path = work_folder(spark, "csv_records")
    layouts = sorted(set(files.headers.values()) - {None}) or [()]
    starts = spark.sparkContext.broadcast(files.starts)

    def split(records: DataFrame) -> DataFrame:
        """The fields of whole records, and whether the record is kept."""
        text = F.regexp_replace("record", r"\r\z", "")
        parsed = records.withColumn("fields", F.when(~F.col("cut"), csv_text.fields(text)))
        cells = []
        for name in columns:
            at = _by_layout([header.index(name) + 1 if name in header else 0 for header in layouts])
            cells.append(null_if_token(F.when(at > 0, F.try_element_at("fields", at))))
        long = F.size("fields") > _by_layout([len(header) for header in layouts])
        return parsed.select(
            F.col("file").alias("file_name"),
            "start",
            "layout",
            "record_no",
            F.when(F.col("cut"), F.col("record")).alias("record"),
            F.when(~F.col("cut") & ~long, F.array(*cells)).alias("cells"),
            F.when(long, F.col("fields")).alias("fields"),
            F.when(F.col("cut"), "part").when(long, "rejected").otherwise("kept").alias("kind"),
        )

    with _same_ranges(spark):
        found = _lines(spark, files.paths).mapInArrow(lambda batches: _records(batches, starts.value), RECORD_SQL)
        # One folder for all kinds: a folder for each would make every task sort its records by kind.
        split(found.filter("record_no > 0")).write.parquet(path)
    schema = (
        "file_name string, start long, layout int, record_no long, record string, "
        "cells array<string>, fields array<string>, kind string"
    )
    stored = spark.read.schema(schema).parquet(path)
    rows = stored.filter("kind != 'part'")
    if any(start.cut for start in files.starts.values()):
        parts = stored.filter("kind = 'part'").groupBy(F.col("file_name").alias("file"), "layout", "record_no")
        in_order = F.array_sort(F.collect_list(F.struct("start", "record")))
        whole = parts.agg(F.array_join(F.transform(in_order, lambda part: part["record"]), "\n").alias("record"))
        rows = rows.unionByName(split(whole.withColumns({"cut": F.lit(False), "start": F.lit(0).cast("long")})))
    kept = [F.col("cells")[n].alias(name) for n, name in enumerate(columns)]
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(files.lines / TASK_LINES))
    # Neighbours stay together, since they often tell of the same errors.
    block = F.floor(F.col("record_no") / BLOCK_RECORDS)
    return (
        rows.filter("kind = 'kept'").select("file_name", "record_no", *kept).repartition(tasks, "file_name", block),
        rows.filter("kind = 'rejected'").select("file_name", "record_no", "fields"),
    )

"""Landed CSV files: which ones a load reads, and their records as text cells.

Files arrive as rows of a ``landing_files`` table (``file_id, run_id, path,
content``). Listing is plain Spark; splitting a file into records runs in a
``mapInArrow`` task per batch of files, because a CSV record may span lines
(quoted line breaks) and its fields must be bound by that file's own header
rather than by position. Every later step (typing, validation, grouping) is
built-in Spark again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.schemas import CSV_HEADERS, CSV_RECORDS, REQUIRED_COLUMNS
from barflow.udfs import ship_package

# Relative name of a landed file: the part of its path after the third '/'.
_RELATIVE_NAME = r"^[^/]*/[^/]*/[^/]*/(.*)$"
# Records per Arrow batch handed back to Spark; bounds task memory on big files.
_BATCH_ROWS = 8_192


def relative_name(path: Column) -> Column:
    return F.regexp_extract(path, _RELATIVE_NAME, 1)


def is_loadable_name(path: Column) -> Column:
    """A '.csv' name (case-sensitive) lying directly inside its run directory."""
    rel = relative_name(path)
    return (rel != "") & ~rel.contains("/") & rel.endswith(".csv")


def discover_csv(landing: DataFrame) -> DataFrame:
    """Files a load reads: ``run_id, path, size_bytes`` of every loadable CSV.

    Names starting with '_' or '.' are listed (unlike Spark's file sources,
    which hide them); upper-case '.CSV', other extensions and files in
    sub-folders are not. Zero-byte and header-only files are listed.
    """
    return (landing.filter(is_loadable_name(F.col("path")))
            .select("run_id", "path", F.octet_length("content").cast("long").alias("size_bytes")))


def loadable_files(landing: DataFrame) -> DataFrame:
    """The listed files with everything a scan needs."""
    return landing.filter(is_loadable_name(F.col("path"))).select(
        "file_id", "run_id", "path", "content")


def _split_records(content: bytes):
    """Yield the non-blank records of one CSV file as lists of field texts."""
    import csv
    import io
    import re

    text = content.decode("utf-8", errors="replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    # Only LF and CRLF end a record, but the csv module also stops at a lone
    # CR, so a character that the text doesn't hold stands in for it.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text) if "\r" in text else ""
    if stand_in:
        text = re.sub(r"\r(?!\n)", stand_in, text)
    for fields in csv.reader(io.StringIO(text, newline="")):
        if fields:
            yield [field.replace(stand_in, "\r") for field in fields] if stand_in else fields


def _header_positions(header: list[str], names=REQUIRED_COLUMNS) -> list[int | None]:
    pos = []
    for name in names:
        try:
            pos.append(header.index(name))
        except ValueError:
            pos.append(None)
    return pos


def one_by_one(batches, *names):
    """The named values of each row, made only when it is its turn: of all contents, one at a time is copied."""
    for batch in batches:
        columns = [batch.column(name) for name in names]
        for i in range(batch.num_rows):
            yield [column[i].as_py() for column in columns]
        del batch, columns  # before the next batch is read


def _records_batches(batches, carry=(), bind=REQUIRED_COLUMNS, schema=None):
    import csv
    import sys

    import pyarrow as pa

    csv.field_size_limit(sys.maxsize)
    names = [*carry, "file_id", "record", *bind, "extra_fields", "header"]
    cols = {n: [] for n in names}

    def flush():
        batch = pa.RecordBatch.from_pydict(cols, schema=schema)
        for v in cols.values():
            v.clear()
        return batch

    for fid, content, *carried in one_by_one(batches, "file_id", "content", *carry):
        records = _split_records(content) if content else iter(())
        header = next(records, [])
        pos = _header_positions(header, bind)
        width = len(header)
        for name in names:
            cols[name].append(None)
        for c, value in zip(carry, carried):
            cols[c][-1] = value
        cols["file_id"][-1], cols["record"][-1] = fid, 0
        cols["header"][-1] = header if content else None
        for n, fields in enumerate(records, start=1):
            for c, value in zip(carry, carried):
                cols[c].append(value)
            cols["file_id"].append(fid)
            cols["record"].append(n)
            k = len(fields)
            for name, p in zip(bind, pos):
                cols[name].append(fields[p] if p is not None and p < k else None)
            cols["extra_fields"].append(k - width if k > width else 0)
            cols["header"].append(None)
            if len(cols["file_id"]) >= _BATCH_ROWS:
                yield flush()
    if cols["file_id"]:
        yield flush()


def _header_batches(batches):
    import csv
    import sys

    import pyarrow as pa

    csv.field_size_limit(sys.maxsize)
    schema = pa.schema([("file_id", pa.int64()), ("header", pa.list_(pa.string()))])
    for batch in batches:
        headers = [next(_split_records(content), None) if content else None
                   for (content,) in one_by_one([batch], "content")]
        yield pa.RecordBatch.from_pydict({"file_id": batch.column("file_id"), "header": headers}, schema=schema)


def scan_files(files: DataFrame, carry: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """The header and all data records of the given files, from one pass over each.

    ``files`` holds ``file_id`` and ``content``. Every file has a row with
    ``record`` 0 and its ``header``, which is null for a file without bytes and
    empty for one with blank lines only. The rows after it are those of
    ``scan_records``, whose ``header`` is null.

    ``carry`` names columns of ``files`` copied onto each row (such as
    ``run_id`` and ``path``), which saves a join back to the file list;
    ``extra`` names further header columns to bind as text (such as ``symbol``).
    """
    import functools

    import pyarrow as pa

    ship_package(files.sparkSession)
    bind = (*REQUIRED_COLUMNS, *extra)
    fields = [f for f in files.schema.fields if f.name in carry]
    out = T.StructType([*fields, *CSV_RECORDS.fields[:2],
                        *[T.StructField(c, T.StringType()) for c in bind],
                        CSV_RECORDS.fields[-1], CSV_HEADERS.fields[-1]])
    arrow_schema = pa.schema(
        [(f.name, pa.int64() if isinstance(f.dataType, T.LongType) else pa.string()) for f in fields]
        + [("file_id", pa.int64()), ("record", pa.int32())]
        + [(c, pa.string()) for c in bind] + [("extra_fields", pa.int32()), ("header", pa.list_(pa.string()))])
    fn = functools.partial(_records_batches, carry=tuple(f.name for f in fields), bind=bind,
                           schema=arrow_schema)
    return files.select(*[f.name for f in fields], "file_id", "content").mapInArrow(fn, out)


def scan_records(files: DataFrame, carry: tuple[str, ...] = (),
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Text cells of every data record of the given files.

    One row per record after the header: ``file_id, record`` (1-based), the
    six required cells bound by the file's header (the first column of a
    repeated name; NULL when the header lacks it or the record is short) and
    ``extra_fields``, the number of fields beyond the header. Blank lines are
    skipped, a byte-order mark is dropped, quoted fields may hold commas,
    doubled quotes and line breaks. For ``carry`` and ``extra`` see ``scan_files``.
    """
    return scan_files(files, carry, extra).where("record > 0").drop("header")


def scan_headers(files: DataFrame) -> DataFrame:
    """``file_id, header``: the header fields of each file, NULL for an empty file."""
    ship_package(files.sparkSession)
    return files.select("file_id", "content").mapInArrow(_header_batches, CSV_HEADERS)

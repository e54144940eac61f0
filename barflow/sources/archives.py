"""Downloaded ZIP archives: checking them and unpacking their members.

Spark's file readers would read a ZIP as text, so each archive is opened in
a ``mapInArrow`` task with the standard ``zipfile`` module. Unpacked members
come back as rows (``archive_id, member, size_bytes, content``) rather than
as loose files written by executors: Spark's own commit protocol then makes
a task retry harmless, a rejected archive leaves nothing behind, and the
members can be written as one landed-files table on shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from barflow.sources.landing import one_by_one
from barflow.udfs import ship_package

ZIP_SIGNATURE = b"PK\x03\x04"

ARCHIVE_CHECKS = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("members", T.IntegerType()),
    T.StructField("csv_members", T.IntegerType()),
])

# Files of unpacked archives. Each archive also has a row without a member, which tells its status.
UNPACKED = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("content", T.BinaryType()),
])


def _unsafe(name: str) -> bool:
    """An absolute member path, or one with a '..' segment."""
    parts = name.replace("\\", "/").split("/")
    absolute = name.startswith(("/", "\\")) or name[1:3] in (":/", ":\\")
    return absolute or ".." in parts


def inspect_archive(payload: bytes | None):
    """``(status, files)``: the first failed check, and file members in archive order.

    Status is 'empty', 'not_zip', 'damaged' (the directory or a member cannot
    be read in full, such as a truncated download), 'unsafe_path', else 'ok'.
    ``files`` is a list of ``(name, bytes)`` for file members (directory
    entries excluded) when the status is 'ok'.
    """
    import io
    import zipfile
    import zlib

    if not payload:
        return "empty", []
    if not payload.startswith(ZIP_SIGNATURE):
        return "not_zip", []
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as zf:
            names = [i.filename for i in zf.infolist()]
            files = [(i.filename, zf.read(i)) for i in zf.infolist() if not i.is_dir()]
    except (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, OSError,
            NotImplementedError, ValueError, RuntimeError):
        return "damaged", []
    if any(map(_unsafe, names)):
        return "unsafe_path", []
    return "ok", files


def _is_loadable(name: str) -> bool:
    return "/" not in name and name.endswith(".csv")


def _check_batches(batches):
    import pyarrow as pa

    schema = pa.schema([("archive_id", pa.int64()), ("status", pa.string()),
                        ("members", pa.int32()), ("csv_members", pa.int32())])
    for batch in batches:
        out = {"archive_id": [], "status": [], "members": [], "csv_members": []}
        for aid, payload in one_by_one([batch], "archive_id", "payload"):
            status, files = inspect_archive(payload)
            names = {name for name, _ in files}
            ok = status == "ok"
            out["archive_id"].append(aid)
            out["status"].append(status)
            out["members"].append(len(names) if ok else None)
            out["csv_members"].append(sum(map(_is_loadable, names)) if ok else None)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def _unpack_batches(batches):
    import pyarrow as pa

    schema = pa.schema([("archive_id", pa.int64()), ("feed", pa.string()), ("status", pa.string()),
                        ("member", pa.string()), ("content", pa.binary())])
    for aid, feed, payload in one_by_one(batches, "archive_id", "feed", "payload"):
        status, files = inspect_archive(payload)
        latest = dict(files)  # a repeated name: the later member wins
        rows = 1 + len(latest)
        yield pa.RecordBatch.from_pydict(
            {"archive_id": [aid] * rows, "feed": [feed] * rows, "status": [status] * rows,
             "member": [None, *latest], "content": [None, *latest.values()]}, schema=schema)


def check_archives(archives: DataFrame) -> DataFrame:
    """``archive_id, status, members, csv_members`` for every archive row."""
    ship_package()
    return archives.select("archive_id", "payload").mapInArrow(_check_batches, ARCHIVE_CHECKS)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """The rows of ``UNPACKED`` for every archive, from one pass over it.

    An archive's first row has no member. It is followed by one row per file
    left after unpacking into the archive's own directory: directory entries
    give none, and of two members with one name the later wins. An archive
    with any status but ``ok`` has no files.
    """
    ship_package()
    return archives.select("archive_id", "feed", "payload").mapInArrow(_unpack_batches, UNPACKED)


def is_loadable_member(member: Column) -> Column:
    """A '.csv' name (case-sensitive) at the top of its archive."""
    return ~member.contains("/") & member.endswith(".csv")

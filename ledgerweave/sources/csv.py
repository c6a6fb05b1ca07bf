"""CSV files in and out, in one dialect that reads back what it writes.

The dialect: comma separator, ``"`` quoting with inner quotes doubled,
surrounding spaces kept, null written as an empty field, a header line, and
timestamps to the microsecond.  Reading in the same dialect with
``multi_line=True`` restores values that hold commas, quotes or line breaks;
an empty string and a null both come back as null, unless the ``KEEP_EMPTY``
options are added.

Writes are distributed: every task writes its own part file and Spark's
commit protocol publishes them together, so nothing passes through the
driver.  With ``single_file=True`` many tasks write one file with one header.
Reading with ``multi_line=True`` takes every file in one task;
``sources.largecsv`` reads a large file with many.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import select_columns
from ..functions.names import col

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Options shared by reader and writer.
DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

# A file whose values may hold line breaks is read by one task, so a task with many
# rows to write makes several files.
MOST_FILE_ROWS = 1 << 19
WRITE_OPTIONS = {**DIALECT, "header": "true", "emptyValue": "", "maxRecordsPerFile": str(MOST_FILE_ROWS)}
# Added to both, these keep empty strings apart from nulls: written as ``""``,
# and read back so, since no value equals the marker that stands for null.
KEEP_EMPTY_WRITE = {"emptyValue": '""'}
KEEP_EMPTY_READ = {"emptyValue": "", "nullValue": "\0"}
# Bytes that one task copies into a single file.
COPY_BYTES = 64 << 20


def read_csv(spark: SparkSession, path: str | Sequence[str],
             columns: Sequence[str] | None = None,
             schema: T.StructType | str | None = None,
             infer_schema: bool = False, multi_line: bool = False,
             header: bool = True, **options) -> DataFrame:
    """Read CSV files with a header into a DataFrame.

    With ``schema`` the files are read without an inference pass.  With
    ``infer_schema=True`` Spark infers the types in an extra pass over the
    data; otherwise every column is a string.  Either way every file's header
    is checked against the schema (``enforceSchema`` off), so a file with
    reordered columns fails instead of silently swapping values.
    ``columns`` keeps only those columns, pruned inside the scan.
    """
    reader = spark.read.options(**DIALECT).option("header", str(header).lower())
    reader = reader.option("multiLine", str(multi_line).lower())
    reader = reader.option("enforceSchema", "false")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer_schema).lower())
    reader = reader.options(**options)
    paths = [path] if isinstance(path, str) else list(path)
    return select_columns(reader.csv(paths), columns)


def _place(name: str) -> tuple[str, str, str]:
    """Scheme, host and plain path of a qualified file name."""
    parsed = urlparse(name)
    path = unquote(parsed.path)
    scheme = parsed.scheme or "file"
    return scheme, parsed.netloc, os.path.realpath(path) if scheme == "file" else os.path.normpath(path)


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme, host and folder that Hadoop would give it,
    URI-encoded like the names of input files."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(target).toUri().toString()


def _input_files(df: DataFrame) -> list[str]:
    """The files behind ``df``, fetched from the JVM in one call.

    ``DataFrame.inputFiles`` crosses into the JVM once per file, which is
    slow for inputs of many thousands of files.
    """
    try:
        jvm = df.sparkSession.sparkContext._jvm
        joined = jvm.java.lang.String.join("\n", df._jdf.inputFiles())
        return [name for name in joined.split("\n") if name]
    except Exception:
        return list(df.inputFiles())


def check_output_path(out_path: str, inputs: Iterable[DataFrame | str],
                      spark: SparkSession | None = None) -> None:
    """Refuse an output folder that is, or holds, a file of any input.

    Overwriting such a folder would delete the data being read.  Inputs are
    DataFrames, whose file listing needs no job, or (with ``spark``) folders,
    which must not lie in the output folder nor it in them.
    """
    inputs = list(inputs)
    spark = spark or next(df.sparkSession for df in inputs if isinstance(df, DataFrame))
    out = _place(_qualified(spark, out_path))
    for source in inputs:
        folder = isinstance(source, str)
        names = [_qualified(spark, source)] if folder else _input_files(source)
        for name in names:
            place = _place(name)
            inside = lambda inner, outer: inner == outer or inner.startswith(outer.rstrip("/") + "/")
            if place[:2] == out[:2] and (inside(place[2], out[2]) or folder and inside(out[2], place[2])):
                raise ValueError(f"output folder {out_path} holds the input {name}")


def _write_single_file(df: DataFrame, folder: str, out_path: str, mode: str, options: dict) -> None:
    """One CSV file in ``out_path``, a folder that driver and executors reach as
    ``folder``.

    The rows are written as part files beside it.  Tasks then copy these, a
    bounded piece each, to their places behind the header of one file, which
    is moved into ``out_path`` when it is complete.
    """
    beside = f"{folder}.parts-{uuid.uuid4().hex}"

    def parts(of: str) -> list[str]:
        return sorted(entry.path for entry in os.scandir(of) if entry.name.startswith("part-"))

    def copy(piece: tuple[str, int, int, str, int]) -> None:
        source, start, left, target, place = piece
        with open(source, "rb") as rows, open(target, "r+b") as whole:
            rows.seek(start)
            whole.seek(place)
            while left:
                block = rows.read(min(left, 1 << 20))
                if not block:
                    raise EOFError(f"{source} is shorter than when it was written")
                whole.write(block)
                left -= len(block)

    header = df.limit(0)
    try:
        df.write.options(**options).option("header", "false").csv(f"file://{beside}/rows")
        header.write.options(**options).csv(f"file://{beside}/whole")
        [whole] = parts(f"{beside}/whole")
        pieces, place = [], os.path.getsize(whole)
        for source in parts(f"{beside}/rows"):
            size = os.path.getsize(source)
            pieces += [(source, start, min(COPY_BYTES, size - start), whole, place + start)
                       for start in range(0, size, COPY_BYTES)]
            place += size
        if pieces:
            df.sparkSession.sparkContext.parallelize(pieces, len(pieces)).foreach(copy)
        earlier = parts(folder) if os.path.isdir(folder) else []
        header.write.mode(mode).options(**options).csv(out_path)
        for made in set(parts(folder)).difference(earlier):
            checksum = os.path.join(folder, f".{os.path.basename(made)}.crc")
            if os.path.exists(checksum):  # of the header alone
                os.remove(checksum)
            os.replace(whole, made)
    finally:
        shutil.rmtree(beside, ignore_errors=True)


def write_csv(df: DataFrame, out_path: str, single_file: bool = False,
              mode: str = "overwrite", guard_inputs: Iterable[DataFrame] | None = None,
              **options) -> None:
    """Write ``df`` as CSV with a header into the folder ``out_path``.

    ``mode='overwrite'`` replaces earlier content.  ``guard_inputs`` are the
    DataFrames whose files must not live under ``out_path``; the write's own
    input is always guarded.  ``single_file=True`` writes exactly one part
    file (one header line, header only when there are no rows).  Many tasks
    write it where the folder is in a mounted file system; other stores can't
    take a file in pieces, so there, and with an encoding or compression of its
    own, all rows go through one task.
    """
    check_output_path(out_path, [df, *(guard_inputs or [])])
    if len(df.columns) == 1:
        # A null alone on its line would be an empty line, which readers skip;
        # a quoted empty field reads back as null.
        df = df.select(F.coalesce(col(df.columns[0]).cast("string"), F.lit("")).alias(df.columns[0]))
        options = {"emptyValue": '""', **options}
    if single_file:
        scheme, _, folder = _place(_qualified(df.sparkSession, out_path))
        if scheme == "file" and not {"encoding", "charset", "compression", "codec"}.intersection(map(str.lower, options)):
            return _write_single_file(df, folder, out_path, mode, {**WRITE_OPTIONS, **options})
        # repartition, not coalesce: coalesce(1) would also run the upstream
        # join in a single task.
        df = df.repartition(1)
        options = {**options, "maxRecordsPerFile": "0"}
    df.write.mode(mode).options(**WRITE_OPTIONS).options(**options).csv(out_path)

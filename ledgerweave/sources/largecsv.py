"""Large CSV files whose quoted values may hold line breaks, read by many tasks.

Spark's own reader takes such a file in one task, since a line break may or may
not end a record.  Here Spark reads the file's lines in splits, the lines get
their numbers, and ``sources.landed`` puts the records together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.csvtext import fields_sql, strip_bom_sql
from ..session import saved, work_folder
from .csv import DIALECT
from .landed import landed_records


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of the text files in ``path``.

    The lines are kept as Parquet in the shared checkpoint folder, which tells
    each row's place in its split; the line counts of the splits before it, one
    row per split, make that a line number.
    """
    kept = work_folder(spark, "numbered_lines")
    (spark.read.text(path, lineSep="\n")
     .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
             F.col("value").alias("line"))
     .write.option("maxRecordsPerFile", 0).parquet(kept))
    lines = spark.read.schema("file_name STRING, split BIGINT, line STRING").parquet(kept).select(
        "*", F.col("_metadata.row_index").alias("place"))
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = saved(lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("size"))
                   .select("file_name", "split", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first") + 1)
                           .alias("shift")))
    return lines.join(F.broadcast(splits), ["file_name", "split"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_large_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of CSV files in the dialect of ``sources.csv``, with a header that
    must name the columns of ``schema`` in order.

    The same rows as ``read_csv(..., schema=schema, multi_line=True)``.
    """
    lines = numbered_lines(spark, path)
    names = [name.lower() for name in spark.createDataFrame([], schema).columns]
    header = F.expr(fields_sql(strip_bom_sql("line"), len(names) + 1))
    for row in lines.where("line_no = 1").select(header.alias("names")).distinct().collect():
        if [name.lower() for name in row.names] != names:
            raise ValueError(f"the header of a file in {path} is {row.names}, not {names}")
    records, _ = landed_records(lines)
    return (records.where("record_line <> header_line")
            .select(F.from_csv("record", schema, DIALECT).alias("row")).select("row.*"))

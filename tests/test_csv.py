"""The CSV dialect reads back what it writes."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from ledgerweave.sources import csv
from ledgerweave.sources.csv import read_csv, write_csv
from ledgerweave.sources.largecsv import read_large_csv

SCHEMA = "id long, text string, at timestamp_ntz"
# Made-up values with a quote, a comma, a line break, padding and accents.
ROWS = [(1, 'say "hi", then\nleave', datetime.datetime(2026, 1, 2, 3, 4, 5, 123456)),
        (2, "  padded  ", datetime.datetime(2026, 5, 6, 7, 8, 9, 1)),
        (3, "Curaçao", datetime.datetime(2026, 12, 31, 23, 59, 59)),
        (4, None, datetime.datetime(2026, 2, 2))]


def test_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = os.path.join(scratch, "out")
    write_csv(df, out)
    assertDataFrameEqual(read_csv(spark, out, schema=SCHEMA, multi_line=True), df)


def test_empty_string_reads_back_as_null(spark, scratch):
    df = spark.createDataFrame([(1, "")], "id long, text string")
    out = os.path.join(scratch, "out")
    write_csv(df, out)
    assert read_csv(spark, out, schema="id long, text string").collect()[0].text is None


def test_single_file_has_one_header(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    out = os.path.join(scratch, "one")
    write_csv(df, out, single_file=True)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as handle:
        assert handle.read().count("id,text,at") == 1


def test_single_file_without_rows_holds_only_the_header(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    out = os.path.join(scratch, "empty")
    write_csv(df, out, single_file=True)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as handle:
        assert handle.read().strip() == "id,text,at"


def test_overwrite_replaces_and_input_folder_is_refused(spark, scratch):
    out = os.path.join(scratch, "out")
    write_csv(spark.createDataFrame(ROWS, SCHEMA), out)
    write_csv(spark.createDataFrame(ROWS[:1], SCHEMA), out)
    assert read_csv(spark, out, schema=SCHEMA, multi_line=True).count() == 1
    stored = read_csv(spark, out, schema=SCHEMA, multi_line=True)
    with pytest.raises(ValueError):
        write_csv(stored, out)
    with pytest.raises(ValueError):
        write_csv(stored, scratch)
    assert read_csv(spark, out, schema=SCHEMA, multi_line=True).count() == 1


def test_declared_schema_refuses_reordered_header(spark, scratch):
    path = os.path.join(scratch, "in")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w", encoding="utf-8") as handle:
        handle.write("b,a\n1,2\n")
    with pytest.raises(Exception):
        read_csv(spark, path, schema="a string, b string").collect()


def test_inference_reads_leading_zeros_as_numbers(spark, scratch):
    path = os.path.join(scratch, "in")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w", encoding="utf-8") as handle:
        handle.write("id,code\n1,00101\n")
    inferred = read_csv(spark, path, infer_schema=True).collect()[0]
    assert inferred.code == 101
    assert read_csv(spark, path, schema="id int, code string").collect()[0].code == "00101"


def test_reordered_headers_fail_with_inference_too(spark, scratch):
    path = os.path.join(scratch, "two")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w", encoding="utf-8") as handle:
        handle.write("a,b\n1,2\n")
    with open(os.path.join(path, "b.csv"), "w", encoding="utf-8") as handle:
        handle.write("b,a\n3,4\n")
    with pytest.raises(Exception):
        read_csv(spark, path, infer_schema=True).collect()


def test_single_file_is_written_and_read_by_many_tasks(spark, scratch, monkeypatch):
    """The file is the parts in order, made of pieces smaller than a part."""
    monkeypatch.setattr(csv, "COPY_BYTES", 1000)
    # Made-up values: some with a quote, a comma, and line breaks between plain lines.
    text = F.expr("CASE id % 7 WHEN 0 THEN 'a \"b\", \n\nplain, line\n' WHEN 1 THEN NULL WHEN 2 THEN ' é\r\n' "
                  "WHEN 3 THEN '\"' ELSE concat('x', id) END")
    df = spark.range(0, 3000, 1, 5).select("id", text.alias("text"), F.lit(None).cast("double").alias("none"))
    out = os.path.join(scratch, "one")
    write_csv(spark.range(3), out)
    context, group = spark.sparkContext, "one file in pieces"
    context.setJobGroup(group, group)
    write_csv(df, out, single_file=True)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(group)
              for stage in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages) > 5
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert os.listdir(scratch) == ["one"]
    assertDataFrameEqual(read_csv(spark, out, schema=df.schema, multi_line=True), df)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_large_csv(spark, out, "id long, text string, none double")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assertDataFrameEqual(rows, df)
    assert rows.rdd.getNumPartitions() > 1
    with pytest.raises(ValueError):
        read_large_csv(spark, out, "text string, id long, none double")


def test_one_task_with_many_rows_makes_several_files(spark, scratch):
    """So that no task has to read them all again."""
    out = os.path.join(scratch, "many")
    df = spark.range(0, 1_200_000, 1, 1)
    write_csv(df, out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 3
    back = read_csv(spark, out, schema="id long", multi_line=True)
    assert back.agg(F.count("id"), F.countDistinct("id"), F.max("id")).first()[:] == (1_200_000, 1_200_000, 1_199_999)
    write_csv(df, out, single_file=True)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    write_csv(df, out, single_file=True, encoding="UTF-8")
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1

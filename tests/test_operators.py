"""Rules of the column, filter and join operators."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from ledgerweave.functions.columns import (drop_columns, rename_columns, renamed_names,
                                           select_columns)
from ledgerweave.operators.filters import filter_in
from ledgerweave.operators.joins import find_hot_keys, join_on, salted_join


@pytest.fixture
def people(spark):
    return spark.createDataFrame(
        [(1, "a@x.test", "Netherlands", "p1"), (2, "b@x.test", "netherlands", "p2"),
         (3, "c@x.test", "Netherlands ", "p3"), (4, None, None, "p4"),
         (None, "e@x.test", "United Kingdom", "p5"), (1, "a@x.test", "Netherlands", "p1")],
        "id long, email string, country string, phone string")


def test_select_keeps_list_order_and_matches_case(people):
    out = select_columns(people, ["COUNTRY", "id"])
    assert out.columns == ["country", "id"]
    assert out.count() == 6


def test_select_empty_or_missing_list_keeps_all(people):
    assert select_columns(people, None).columns == people.columns
    assert select_columns(people, []).columns == people.columns


def test_select_unknown_column_fails_before_running(people):
    with pytest.raises(AnalysisException):
        select_columns(people, ["id", "nope"])


def test_select_takes_dotted_names_literally(spark):
    df = spark.createDataFrame([(1, 2)], ["a.b", "c"])
    assert select_columns(df, ["a.b"]).collect()[0][0] == 1


def test_filter_is_exact_and_keeps_repeats(people):
    out = filter_in(people, "country", ["Netherlands", "United Kingdom", None])
    assert sorted(r.id or 0 for r in out.collect()) == [0, 1, 1]


def test_filter_empty_list_selects_nothing(people):
    assert filter_in(people, "country", []).count() == 0
    assert filter_in(people, "country", None).count() == 0


def test_renames_apply_in_order(people):
    assert renamed_names(["a", "b"], [("a", "b"), ("b", "c")]) == ["c", "c"]
    out = rename_columns(people, [("email", "contact"), ("contact", "mail")])
    assert out.columns == ["id", "mail", "country", "phone"]


def test_renames_skip_blank_null_and_absent_entries(people):
    entries = [{"original_name": "EMAIL", "new_name": "e_mail"},
               {"original_name": "", "new_name": "blank"},
               {"original_name": "missing", "new_name": "x"},
               {"original_name": None, "new_name": "y"}]
    assert rename_columns(people, entries).columns == ["id", "e_mail", "country", "phone"]


def test_rename_collision_is_refused(people):
    with pytest.raises(ValueError):
        rename_columns(people, {"email": "country"})


def test_drop_ignores_absent_names(people):
    out = drop_columns(people, ["phone", "cc_n"])
    assert out.columns == ["id", "email", "country"]
    assert out.count() == 6


def test_join_multiplies_and_skips_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n"), (3, "c")], "id long, l string")
    right = spark.createDataFrame([("x", 1), ("y", 1), ("z", None), ("w", 2)], "r string, id long")
    out = join_on(left, right, "id")
    assert out.columns == ["id", "l", "r"]
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "a", "x"), (1, "a", "y"), (1, "b", "x"), (1, "b", "y")]


def test_join_refuses_shared_columns_and_mixed_key_types(spark):
    left = spark.createDataFrame([(1, "a")], "id long, v string")
    right = spark.createDataFrame([(1, "a")], "id long, v string")
    with pytest.raises(ValueError):
        join_on(left, right, "id")
    text_key = spark.createDataFrame([("1", "a")], "id string, w string")
    with pytest.raises(ValueError):
        join_on(left, text_key, "id")


def test_hot_key_paths_equal_the_plain_join(spark):
    left = spark.createDataFrame([(k, f"c{k}") for k in range(20)] + [(1, "dup")],
                                 "id long, name string")
    right = spark.createDataFrame([(1 if i % 3 else i % 20, i) for i in range(300)] + [(None, -1)],
                                  "id long, amount long")
    plain = join_on(left, right, "id")
    assert find_hot_keys(right, "id", 0.2) == [1]
    assertDataFrameEqual(join_on(left, right, "id", hot_keys=[1]), plain)
    assertDataFrameEqual(salted_join(left, right, "id", "id", 5), plain)


def test_hot_key_join_is_split_by_adaptive_execution(spark):
    # One key holds a third of the right side's rows.
    left = spark.range(0, 300).select(F.col("id"), F.lit("x").alias("name"))
    right = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 300).alias("id"),
        F.col("id").alias("v"))
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    saved = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        out = join_on(left, right, "id")
        assert len(out.collect()) == 30000
        final = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in final
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_shuffle_partitions_for_scales_with_volume():
    from ledgerweave.session import shuffle_partitions_for

    assert shuffle_partitions_for(30 * 10 ** 12) == 111759
    assert shuffle_partitions_for(10 ** 6, cores=8) == 16


def test_join_keeps_left_order_with_key_in_the_middle(spark):
    left = spark.createDataFrame([("x", 1)], "p string, k long")
    right = spark.createDataFrame([(1, "y")], "k long, q string")
    out = join_on(left, right, "k")
    assert out.columns == ["p", "k", "q"]
    assert [tuple(r) for r in out.collect()] == [("x", 1, "y")]


def test_broadcast_only_after_measuring(spark):
    from ledgerweave.operators.joins import broadcast_if_small, measured_bytes

    small = spark.createDataFrame([(1, "Netherlands")], "id long, country string")
    assert 0 < measured_bytes(small) < 200
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).select(F.col("id"))
        marked = big.join(broadcast_if_small(small), "id")
        unmarked = big.join(broadcast_if_small(small, max_bytes=1), "id")
        assert "BroadcastHashJoin" in marked._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in unmarked._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def test_no_local_scratch_folder_on_a_cluster():
    from ledgerweave.session import checkpoint_root

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        conf = Conf()
        sparkContext = Context()

    with pytest.raises(RuntimeError):
        checkpoint_root(Session())

"""An export never replaces a folder that its inputs lie in."""

import os

import pytest

from ledgerweave.plans.collation import collate_to_csv
from ledgerweave.sources.csv import check_output_path, read_csv, write_csv


@pytest.fixture
def inputs(spark, scratch):
    folder = os.path.join(scratch, "my data")
    spark.createDataFrame([(1, "a@example.com", "Netherlands")], "id long, email string, country string") \
        .write.parquet(f"{folder}/clients")
    spark.createDataFrame([(1, "addr", "visa")], "id long, btc_a string, cc_t string") \
        .write.parquet(f"{folder}/financials")
    return folder, spark.read.parquet(f"{folder}/clients"), spark.read.parquet(f"{folder}/financials")


@pytest.mark.parametrize("form", ["{}", "file://{}", "{}/", "{}/clients", "{}/../my data"])
def test_output_over_an_input_is_refused(inputs, form):
    folder, clients, financials = inputs
    with pytest.raises(ValueError):
        collate_to_csv(clients, financials, form.format(folder), ["Netherlands"])
    assert clients.count() == financials.count() == 1


def test_output_beside_the_inputs_replaces_its_own_content(spark, inputs):
    folder, clients, financials = inputs
    for countries, rows in ((["Netherlands"], 1), ([], 0)):
        collate_to_csv(clients, financials, f"{folder}/extract", countries)
        assert read_csv(spark, f"{folder}/extract").count() == rows


def test_source_folders_are_guarded_both_ways(spark, scratch):
    for out in (scratch, f"{scratch}/in", f"{scratch}/in/out"):
        with pytest.raises(ValueError):
            check_output_path(out, [f"{scratch}/in"], spark)
    check_output_path(f"{scratch}/out", [f"{scratch}/in"], spark)


def test_nulls_of_a_single_column_survive(spark, scratch):
    write_csv(spark.createDataFrame([("a",), (None,), ("b",)], "x string"), f"{scratch}/one")
    assert sorted(read_csv(spark, f"{scratch}/one").collect(), key=str) == [("a",), ("b",), (None,)]

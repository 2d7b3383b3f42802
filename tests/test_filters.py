"""Exact repeats among rows whose other columns are hashed."""

from pyspark.sql import functions as F

from cadenza.operators.filters import distinct_rows, in_short


def test_repeats_are_found_by_every_column_and_wide_ones_do_not_travel(spark):
    rows = spark.createDataFrame(
        [(1, "a", None, 0.0), (1, "a", None, -0.0), (1, "a", "", 0.0), (1, None, "a", 0.0), (1, "a", None, None)],
        "id int, agent string, place string, length double")
    assert distinct_rows(rows, "id").count() == rows.dropDuplicates().count() == 4
    assert in_short(rows, "id").columns == ["id", "length", "_rest"]
    assert in_short(rows, "id").agg(F.max(F.length("_rest"))).first()[0] == 16

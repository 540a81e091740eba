"""Skew-safe row numbers equal a plain window row_number, including for one dominant key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from docharvest.operators.ranking import previous_within, row_number_within


def test_matches_window_row_number_with_a_hot_key(spark):
    # key 1 holds most rows, key 3 one row, and NULL is a key of its own
    rows = [(1, i % 7 * 1.0, f"u{i:04d}") for i in range(600)]
    rows += [(2, float(i % 3), f"v{i}") for i in range(40)] + [(3, 0.5, "w")] + [(None, 1.0, "x"), (None, 2.0, "y")]
    df = spark.createDataFrame(rows, "k long, score double, url string")
    order = [F.col("score").desc(), F.col("url").asc()]
    got = row_number_within(df, ["k"], order, partitions=6).select("k", "url", "rank")
    want = df.select("k", "url", F.row_number().over(Window.partitionBy("k").orderBy(*order)).alias("rank"))
    key = lambda r: (r.k is not None, r.k or 0, r.url)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
    assert got.count() == len(rows)


def test_previous_rows_with_a_hot_key(spark):
    rows = [(1, i * 7 % 601, i, None if i % 5 == 0 else f"v{i}") for i in range(601)] + [(2, 1, 1, "a"), (None, 2, 1, "b"), (None, 1, 1, None)]
    df = spark.createDataFrame(rows, "k long, at long, tie long, v string")
    got = previous_within(df, ["k"], ["at", "tie"], ["at", "v"], partitions=6)
    w = Window.partitionBy("k").orderBy("at", "tie")
    want = df.select("*", F.lag("at").over(w).alias("prev_at"), F.lag("v").over(w).alias("prev_v"))
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

"""Row numbers and previous rows within a group that stay balanced when one group is huge.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so a site holding a third of all pages is sorted by a single core.
Here the rows are range-partitioned on (key, order) instead, which splits a
hot key over as many partitions as its size needs; each partition numbers
its own slice and adds the number of rows of the same key in earlier
partitions.  The per-(key, partition) counts table has about one row per key
plus one per partition boundary, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_rank_part"


def _sort_key(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_order(df: DataFrame, keys, order, partitions) -> DataFrame:
    """``df`` range-partitioned by key and order, with the number of each row's partition; stored, so that both stay as they are."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn(PART, F.spark_partition_id()).checkpoint()


def row_number_within(df: DataFrame, keys, order, name="rank", partitions=None) -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row within its key, by ``order``.

    ``order`` must be a total order within a key (add a unique tie-breaker)
    for the numbering to be deterministic.  The range-partitioned rows are
    checkpointed so the partition each row landed in is fixed before it is
    used twice (local numbering and offsets).
    """
    keys = list(keys)
    order = [_sort_key(c) for c in order]
    placed = _in_order(df, keys, order, partitions)
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, PART).orderBy(*order)))
    counts = placed.groupBy(*keys, PART).agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    renamed = {k: f"_offset_{i}" for i, k in enumerate(keys)}
    offsets = counts.select(
        *[F.col(k).alias(renamed[k]) for k in keys], F.col(PART).alias("_offset_part"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
    )
    # NULL is a key of its own, so keys match NULL-safely.
    match = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col(PART) == F.col("_offset_part")]
    joined = local.join(offsets, match)
    return joined.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        PART, "_local", "_offset", "_offset_part", *renamed.values()
    )


def previous_within(df: DataFrame, keys, order, columns, partitions=None) -> DataFrame:
    """``df`` plus ``prev_<column>`` of each of ``columns``: the value of the row before, within the row's key.

    ``order`` names columns, ascending, and must be a total order within a
    key.  A key's first row has no previous one, and NULL is a key of its own.  Each
    partition looks back in its own slice; only a slice's first rows take
    theirs from the last row of the key's slice before it.
    """
    keys, columns = list(keys), list(columns)
    placed = _in_order(df, keys, [F.col(c) for c in order], partitions)
    row = F.struct(*columns)
    local = placed.withColumn("_before", F.lag(row).over(Window.partitionBy(*keys, PART).orderBy(*order)))
    last = placed.groupBy(*keys, PART).agg(F.max_by(row, F.struct(*order)).alias("_last"))
    carried = last.select(*keys, F.col(PART), F.lag("_last").over(Window.partitionBy(*keys).orderBy(PART)).alias("_carried"))
    # only keys that cross a border are left, one for each border at most
    carried = carried.where(F.col("_carried").isNotNull())
    renamed = {k: f"_carried_{i}" for i, k in enumerate([*keys, PART])}
    carried = carried.select("_carried", *[F.col(k).alias(name) for k, name in renamed.items()])
    match = F.lit(True)
    for k, name in renamed.items():
        match = match & F.col(k).eqNullSafe(F.col(name))
    before = F.coalesce("_before", "_carried")
    joined = local.join(F.broadcast(carried), match, "left").withColumn("_before", before)
    return joined.select(*df.columns, *[F.col("_before").getField(c).alias(f"prev_{c}") for c in columns])

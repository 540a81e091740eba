"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are sorted by descending length and cut into blocks.  The longest ones
are searched first, which gives every query a score to beat.  Every other
block is then met with two bounds from the Cauchy-Schwarz inequality.  A query
skips a block when its own length times the block's greatest length is too small.  For the
rest, vectors are rotated onto their principal axes; the products of the first
axes plus the lengths of what remains bound each full product, and only pairs
that can still win are multiplied out, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docharvest.llm.common import read, work_table

QUERY_ROWS, BLOCK_ROWS = 1024, 4096
LEADING = 0.25  # share of the principal axes in the partial products


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector, size): floor(scale * component) as double, of vectors without null or non-finite components."""
    number = "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')"
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(F.expr(f"forall(embedding, {number})"))
    whole = F.expr(f"transform(embedding, x -> CAST(floor({scale} * CAST(x AS double)) AS double))")
    # one vector for each id, also where rows repeat
    return valid.groupBy("vec_id").agg(F.min(whole).alias("vector")).withColumn(
        "size", F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    )


def _dense(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors are filled with zeros."""
    out = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all vectors, strongest first, from their summed outer products."""

    def run(batches):
        total = np.zeros((width, width))
        for batch in batches:
            rows = _dense(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["axis", "products"])

    parts = vectors.select("vector").mapInArrow(run, "axis int, products array<double>").select("axis", F.posexplode("products").alias("other", "product"))
    cells = parts.groupBy("axis", "other").agg(F.sum("product").alias("product")).toArrow()  # width * width numbers
    matrix = np.zeros((width, width))
    matrix[cells["axis"].to_numpy(), cells["other"].to_numpy()] = cells["product"].to_numpy()
    return np.linalg.eigh(matrix)[1][:, ::-1]


BLOCK = "block bigint, longest double, ids binary, vectors binary"


def _blocks(width: int, rows: int):
    """Cut a partition, sorted by length, into packed blocks of at most ``rows`` vectors."""

    def packed(block, ids, vectors):
        return pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), pa.array([float(np.sqrt((vectors**2).sum(axis=1).max()))]), pa.array([ids.tobytes()], pa.binary()),
             pa.array([vectors.tobytes()], pa.binary())],
            names=["block", "longest", "ids", "vectors"],
        )

    def run(batches):
        ids, vectors = np.zeros(0, np.int64), np.zeros((0, width))
        for batch in batches:
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            vectors = np.concatenate([vectors, _dense(batch.column(1), width)])
            while len(ids) >= rows:
                yield packed(ids[0], ids[:rows], vectors[:rows])
                ids, vectors = ids[rows:], vectors[rows:]
        if len(ids):
            yield packed(ids[0], ids, vectors)

    return run


FOUND = "query_id bigint, vec_id bigint, score bigint"


def best_pairs(queries, vectors, query_ids, ids, least, k: int, axes: np.ndarray):
    """The up to ``k`` best partners of each query in one block, as (query row, block row, score).

    ``least`` is the score that each query must reach.  Scores are exact
    whole numbers up to 2**53.
    """
    leading = max(1, int(LEADING * axes.shape[1]))
    slack = 1e-9 * (1 + np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * axes.shape[0])
    q, v = queries @ axes, vectors @ axes
    rest_q, rest_v = (np.sqrt((x[:, leading:] ** 2).sum(axis=1)) for x in (q, v))
    open_pairs = q[:, :leading] @ v[:, :leading].T + np.outer(rest_q, rest_v) + slack >= least[:, None]
    open_pairs &= query_ids[:, None] != ids
    if open_pairs.mean() > 0.05:  # most survive: one matrix product beats picking pairs
        scores = np.where(open_pairs, queries @ vectors.T, -np.inf)
        if scores.shape[1] > k:
            bar = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
            row, column = np.nonzero((scores >= np.maximum(bar, least)[:, None]) & open_pairs)
        else:
            row, column = np.nonzero((scores >= least[:, None]) & open_pairs)
        score = scores[row, column]
    else:
        row, column = np.nonzero(open_pairs)
        score = np.einsum("ij,ij->i", queries[row], vectors[column])
        keep = score >= least[row]
        row, column, score = row[keep], column[keep], score[keep]
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k], score[place < k]


def _search(width: int, k: int, axes: np.ndarray):
    def run(batches):
        for batch in batches:
            for longest, ids, vectors, query_ids, queries, least in zip(*(c.to_pylist() for c in batch.columns)):
                ids, query_ids, least = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64), np.frombuffer(least)
                vectors, queries = (np.frombuffer(x).reshape(-1, width) for x in (vectors, queries))
                able = np.sqrt((queries**2).sum(axis=1)) * longest * (1 + 1e-12) >= least
                if able.any():
                    row, column, score = best_pairs(queries[able], vectors, query_ids[able], ids, least[able], k, axes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[able][row]), pa.array(ids[column]), pa.array(score.astype(np.int64))], names=["query_id", "vec_id", "score"]
                    )

    return run


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


WAITING = "query_block bigint, query_ids binary, queries binary, least binary, shortest double"


def _with_bars(query_blocks: DataFrame, bars: DataFrame) -> DataFrame:
    """Add to every query block the score that each of its queries has to reach, minus infinity where k are not found yet.

    ``shortest``: vectors below this length reach none of these scores.
    """

    def fill(batches):
        for batch in batches:
            out, shortest = [], []
            for ids, queries, known in zip(*(batch.column(c).to_pylist() for c in ("query_ids", "queries", "known"))):
                table = {x["query_id"]: x["score"] for x in known or []}
                least = np.array([table.get(i, -np.inf) for i in np.frombuffer(ids, np.int64).tolist()])
                size = np.sqrt((np.frombuffer(queries).reshape(len(least), -1) ** 2).sum(axis=1))
                bound = np.where(least > 0, np.inf, -np.inf)  # of queries without a length, whose products are all 0
                shortest.append(np.divide(least, size, out=bound, where=size > 0).min())
                out.append(least.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(3)), pa.array(out, pa.binary()), pa.array(shortest, pa.float64())],
                names=["query_block", "query_ids", "queries", "least", "shortest"],
            )

    known = bars.groupBy("query_block").agg(F.collect_list(F.struct("query_id", "score")).alias("known"))  # one entry for each query of a block
    return query_blocks.join(known, "query_block", "left").select("query_block", "query_ids", "queries", "known").mapInArrow(fill, WAITING)


def exact_top_k(vectors: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for every query: query_id, rank, vec_id, score.

    ``vectors`` has columns vec_id and embedding; ``is_query`` is a condition on
    vec_id.  Components count as floor(scale * component).  Vectors that are
    null, or hold null or non-finite components, take no part.  Shorter
    vectors count as filled with zeros, a repeated vec_id counts once (its
    smallest vector), a query is no partner of itself, and ties go to the smaller vec_id.
    Fewer than ``k`` partners are all returned.  Other columns are not read.
    """
    rows = work_table(whole_vectors(vectors, scale), "whole-vectors")
    width, n = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    if not width:  # no vectors, or only empty ones, which all score 0
        rows, width = rows.withColumn("vector", F.array(F.lit(0.0))), 1
    axes = principal_axes(rows, width)
    sorted_rows = rows.repartitionByRange(F.desc("size"), "vec_id").sortWithinPartitions(F.desc("size"), "vec_id")
    sorted_rows = sorted_rows.coalesce(n // BLOCK_ROWS + 1)  # joins neighbours, so that many partitions don't mean many small blocks
    blocks = work_table(sorted_rows.select("vec_id", "vector").mapInArrow(_blocks(width, BLOCK_ROWS), BLOCK), "vector-blocks")
    chosen = rows.where(is_query).select("vec_id", "vector")
    queries = work_table(
        chosen.mapInArrow(_blocks(width, QUERY_ROWS), BLOCK).select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")),
        "query-blocks",
    )

    def search(pairs: DataFrame) -> DataFrame:
        return pairs.select("longest", "ids", "vectors", "query_ids", "queries", "least").mapInArrow(_search(width, k, axes), FOUND)

    first = blocks.orderBy(F.desc("longest"), "block").limit(1)  # one block of bounded size, sent to all queries
    no_bars = queries.select("query_block").limit(0).select("query_block", F.lit(0).alias("query_id"), F.lit(0).alias("score"))
    leaders = work_table(_top(search(_with_bars(queries, no_bars).join(F.broadcast(first))), k), "longest-found")
    places = queries.select("query_block", F.col("query_ids"))
    bars = leaders.where(F.col("rank") == k).select("query_id", "score")

    def members(batches):
        for batch in batches:
            for block, ids in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), block)), pa.array(ids)], names=["query_block", "query_id"])

    bars = places.mapInArrow(members, "query_block bigint, query_id bigint").join(bars, "query_id")
    waiting = work_table(_with_bars(queries, bars), "queries-with-bars")
    others = blocks.join(F.broadcast(first.select("block")), "block", "left_anti")
    # pairs of blocks are chosen by their numbers and lengths alone; then queries, the fewer rows, go to the vectors
    pairs = others.select("block", "longest").join(waiting.select("query_block", "shortest"), F.col("longest") * (1 + 1e-12) >= F.col("shortest"))
    others = search(pairs.select("block", "query_block").join(waiting, "query_block").join(others, "block"))
    return _top(leaders.select("query_id", "vec_id", "score").union(others), k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners among all ``embeddings`` of every vector whose id is divisible by 20."""
    return exact_top_k(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)

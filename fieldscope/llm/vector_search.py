"""Exact top-k search by inner product with a pivot table.

Every vector is stored with its distances to a few pivots.  By the triangle inequality, the largest difference
between a query's and a candidate's distances to the same pivot is a lower bound of their own distance, and so gives
an upper bound of their inner product.  Candidates are evaluated in the order of that bound, and the search stops once
the next bound is below the k-th best score: no candidate left can enter the result.

Vectors near the same pivot, at like distances, are stored together in blocks, each with the range of its distances.
The same bound on these ranges rules out whole pairs of blocks before any vector moves: a query's k-th best score among
a small sample is a floor that all its results reach.  The pairs left are spread over tasks by both of their blocks.

Defined results: vectors that are null or hold a null or non-finite component, and rows without an id, take no part;
shorter vectors count as filled up with zeros; components are held within +-2**28 after scaling, so scores fit a
long; ties go to the smaller id; fewer than k candidates give fewer rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldscope.session import checkpointed

# The sample, of which the first are the pivots, holds the vectors with the smallest id hashes: a bounded choice that
# only affects speed.
SAMPLE = 1024
PIVOTS = 32
QUERIES_PER_BLOCK = 1024
CANDIDATES_PER_BLOCK = 8192
# Blocks of the other side that a block meets in one task, at most about.
BLOCKS_TOGETHER = 64
# Candidates evaluated between two looks at the bound.
STEP = 256
_LIMIT = float(1 << 28)
# Share of the squared lengths that rounding in the distances can cost at most.
_SLACK = 1e-7

_BLOCK = ("n int, ids binary, vectors binary, to_pivots binary, floors binary, low array<double>, high array<double>, "
          "reach double")


def usable(vector: Column) -> Column:
    """True for vectors without nulls, NaN or infinities."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.coalesce(F.exists(vector, bad), F.lit(False))


def _as_matrix(column: pa.Array, scale: float) -> np.ndarray:
    """Rows of integers floor(scale * x), shorter rows filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    made = np.zeros((len(column), max(1, lengths.max(initial=0))), np.int64)
    made[np.arange(made.shape[1]) < lengths[:, None]] = np.clip(np.floor(scale * values), -_LIMIT, _LIMIT)
    return made


def _widened(matrix: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, dim - matrix.shape[1])))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    dim = max(vectors.shape[1], pivots.shape[1])
    a, b = _widened(vectors, dim).astype(np.float64), _widened(pivots, dim).astype(np.float64)
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _by_pivot(pivots: np.ndarray, scale: float):
    """Adds each vector's nearest pivot and the distance to it."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = _distances(_as_matrix(batch.column(1), scale), pivots)
                yield batch.append_column("pivot", pa.array(distances.argmin(1).astype(np.int32))).append_column(
                    "distance", pa.array(distances.min(1)))
    return place


def _floors(ids: np.ndarray, vectors: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th best score among the sample: a score that all its results reach."""
    if len(sample_ids) < k:
        return np.full(len(ids), -np.inf)
    dim = max(vectors.shape[1], sample.shape[1])
    scores = (_widened(vectors, dim) @ _widened(sample, dim).T).astype(np.float64)
    scores[ids[:, None] == sample_ids] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def _pack(sample_ids: np.ndarray, sample: np.ndarray, scale: float, rows: int, k: int = 0):
    """Packs vectors into blocks; those of queries (with ``k``) hold the floor of each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids, vectors = part.column(0).to_numpy(), _as_matrix(part.column(1), scale)
                to_pivots, squares = _distances(vectors, sample[:PIVOTS]), (vectors.astype(np.float64) ** 2).sum(1)
                floors = _floors(ids, vectors, sample_ids, sample, k) if k else np.zeros(len(ids))
                yield pa.RecordBatch.from_pylist([{
                    "n": len(ids), "ids": ids.tobytes(), "vectors": vectors.astype(np.int32).tobytes(),
                    "to_pivots": to_pivots.tobytes(), "floors": floors.tobytes(),
                    "low": to_pivots.min(0).tolist(), "high": to_pivots.max(0).tolist(),
                    "reach": float((squares * (1 + _SLACK) - 2 * floors).max()) + 1}], schema=_BLOCK_SCHEMA)
    return pack


_BLOCK_SCHEMA = pa.schema([
    ("n", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()), ("to_pivots", pa.binary()), ("floors", pa.binary()),
    ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("reach", pa.float64())])


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    n = row["n"]
    return (np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int32).reshape(n, -1).astype(np.int64),
            np.frombuffer(row["to_pivots"], np.float64).reshape(n, -1), np.frombuffer(row["floors"], np.float64))


def _best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _search_block(queries: tuple, candidates: tuple, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    query_ids, query_vectors, query_pivots, floors = queries
    ids, vectors, pivots, _ = candidates
    dim = max(query_vectors.shape[1], vectors.shape[1])
    query_vectors, vectors = _widened(query_vectors, dim), _widened(vectors, dim)
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    for query_id, query, to_pivots, floor in zip(query_ids, query_vectors, query_pivots, floors):
        apart = np.zeros(len(ids))
        for p, distance in enumerate(to_pivots):
            np.maximum(apart, np.abs(pivots[:, p] - distance), out=apart)
        own_square = float((query.astype(np.float64) ** 2).sum())
        # The slack covers rounding in the distances.
        bound = (own_square + squares - apart * apart) / 2 + _SLACK * (own_square + squares) + 1e-3
        order = np.flatnonzero((bound >= floor) & (ids != query_id))
        order = order[np.argsort(-bound[order])]
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, len(order), STEP):
            step = order[start:start + STEP]
            if len(best) == k and bound[step[0]] < best[-1]:
                break
            found = np.concatenate([best, vectors[step] @ query])
            found_ids = np.concatenate([best_ids, ids[step]])
            chosen = _best_of(found_ids, found, k)
            best_ids, best = found_ids[chosen], found[chosen]
        yield query_id, best_ids, best


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row at a time: each holds two whole blocks.
        for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
            found = list(_search_block(_unpack(row["q"]), _unpack(row["c"]), k))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([q for q, _, _ in found], [len(s) for _, _, s in found]).astype(np.int64)),
                pa.array(np.concatenate([i for _, i, _ in found])),
                pa.array(np.concatenate([s for _, _, s in found]))], names=["query_id", "vec_id", "score"])
    return search


def _parts(blocks: DataFrame) -> int:
    """Into how many parts to split a table of blocks so that each holds about ``BLOCKS_TOGETHER``."""
    return -(-blocks.count() // BLOCKS_TOGETHER) or 1


def _promising_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs (q_block, c_block) that can hold a result; reads only the ranges of the blocks, not their vectors."""
    parts = _parts(candidates)
    ranges = lambda blocks, side: blocks.select(*(F.col(c).alias(f"{side}_{c}") for c in ("block", "low", "high", "reach")))
    here = ranges(candidates, "c").withColumn("part", F.pmod(F.xxhash64("c_block"), F.lit(parts)))
    everywhere = ranges(queries, "q").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    apart = F.expr("array_max(transform(q_low, (low, p) -> greatest(low - c_high[p], c_low[p] - q_high[p], 0D)))")
    return here.join(everywhere, "part").where(
        F.col("q_reach") + F.col("c_reach") >= apart * apart * (1 - _SLACK)).select("q_block", "c_block")


def top_k(queries: DataFrame, candidates: DataFrame, k: int, scale: float = 256.0, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` best candidates (never the row with its own id): query_id, rank, vec_id, score."""
    def chosen(table: DataFrame) -> DataFrame:
        return table.select(F.col(id_col).cast("long").alias("id"),
                            F.col(vector_col).cast("array<double>").alias("v")).where(
            F.col("id").isNotNull() & usable(F.col("v")))

    queries, candidates = chosen(queries), chosen(candidates)
    rows = candidates.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().combine_chunks()
    sample_ids = rows.column("id").to_numpy().astype(np.int64)
    sample = _as_matrix(rows.column("v").combine_chunks(), scale) if len(rows) else np.zeros((1, 1), np.int64)

    def blocks(table: DataFrame, pack) -> DataFrame:
        near = table.mapInArrow(_by_pivot(sample[:PIVOTS], scale), "id long, v array<double>, pivot int, distance double")
        order = ["pivot", "distance", F.xxhash64("id")]
        packed = near.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "v").mapInArrow(pack, _BLOCK)
        # Blocks are named by their place, so they are stored before the names are used.
        return checkpointed(packed.withColumn("block", F.monotonically_increasing_id()))

    query_blocks = blocks(queries, _pack(sample_ids, sample, scale, QUERIES_PER_BLOCK, k))
    candidate_blocks = blocks(candidates, _pack(sample_ids, sample, scale, CANDIDATES_PER_BLOCK))
    whole = F.struct("n", "ids", "vectors", "to_pivots", "floors")
    # A block of candidates that many queries need is copied, so that one task holds only a part of its pairs.
    parts = _parts(query_blocks)
    pairs = _promising_pairs(query_blocks, candidate_blocks).withColumn("part", F.pmod(F.xxhash64("q_block"), F.lit(parts)))
    copies = candidate_blocks.select(
        F.col("block").alias("c_block"), whole.alias("c"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    found = pairs.join(query_blocks.select(F.col("block").alias("q_block"), whole.alias("q")), "q_block").join(
        copies, ["c_block", "part"]).select("q", "c").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

"""Exact nearest neighbours by inner product, pruned block by block.

Vectors lie in blocks by range, each with its forward index (the vectors themselves) and the largest and
smallest component of every dimension. For a query, the sum of the largest products that a block's extremes
allow bounds all its scores. Blocks are scored in order of that bound until it falls below the k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeline.sources.sinks import materialize

BLOCK = 256
CHUNK = 4096  # vectors that meet a group of queries at once
CHUNK_SCHEMA = "chunk long, vectors binary, ids binary, numbers binary, queries binary, query_ids binary, query_numbers binary, floors binary"


def _lowest(scores: np.ndarray):
    """What stands for no score."""
    return -np.inf if scores.dtype == np.float64 else np.iinfo(np.int64).min


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest of each row, or the least possible score if there are fewer."""
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), _lowest(scores))


def _exact_in_float(queries: np.ndarray, vectors: np.ndarray) -> bool:
    """Whether floating point, which is fast, holds every sum of products exactly."""
    return float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1] < 2 ** 53


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, as whole numbers where floating point would round them."""
    return queries.astype(np.float64) @ vectors.T.astype(np.float64) if _exact_in_float(queries, vectors) else queries @ vectors.T


def _chunks(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                rows = batch.slice(start, CHUNK)
                sizes = rows["vector"].value_lengths().to_numpy()
                vectors = np.zeros((len(sizes), sizes.max()), np.int64)  # shorter vectors end in zeros
                vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = rows["vector"].flatten().to_numpy()
                asked = np.flatnonzero(rows["asked"].to_numpy(zero_copy_only=False))
                home = _scores(vectors[asked], vectors)
                home[np.arange(len(asked)), asked] = _lowest(home)
                ids, numbers = rows["vec_id"].to_numpy(), rows["number"].to_numpy()
                packed = {"vectors": vectors, "ids": ids, "numbers": numbers, "queries": vectors[asked], "query_ids": ids[asked],
                          "query_numbers": numbers[asked], "floors": np.nextafter(_top(home, k).astype(np.float64), -np.inf)}
                yield pa.record_batch({"chunk": numbers[:1]} | {name: [values.tobytes()] for name, values in packed.items()})

    return run


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, numbers, query_ids, query_numbers = (np.frombuffer(row[c], np.int64) for c in ("ids", "numbers", "query_ids", "query_numbers"))
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
                width = min(vectors.shape[1], queries.shape[1])
                vectors, queries = vectors[:, :width], queries[:, :width]
                kth = np.frombuffer(row["floors"], np.float64).copy()
                own = lambda who, part: query_numbers[who][:, None] == numbers[part]
                starts = np.arange(0, len(ids), BLOCK)
                high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
                bounds = _scores(np.maximum(queries, 0), high) + _scores(np.minimum(queries, 0), low)
                everyone = slice(None)
                if not _exact_in_float(queries, vectors) or (bounds >= kth[:, None]).all():
                    # No block can be ruled out: all are scored at once.
                    best = _scores(queries, vectors)
                    best[own(everyone, everyone)] = _lowest(best)
                    kth = _top(best, k) if best.dtype != np.float64 else np.maximum(kth, _top(best, k))
                else:
                    order = np.argsort(-bounds, axis=1)
                    best = np.full((len(queries), len(ids)), -np.inf)
                    for turn in range(len(starts)):
                        block = order[:, turn]
                        live = bounds[np.arange(len(queries)), block] >= kth
                        if not live.any():
                            break
                        for b in np.unique(block[live]):
                            who, part = np.flatnonzero(live & (block == b)), slice(starts[b], starts[b] + BLOCK)
                            best[who, part] = np.where(own(who, part), -np.inf, _scores(queries[who], vectors[part]))
                        kth = np.maximum(kth, _top(best, k))
                who, what = np.nonzero((best >= kth[:, None]) & (best > _lowest(best)))
                yield pa.record_batch({"query_number": query_numbers[who], "query_id": query_ids[who],
                                       "vec_id": ids[what], "score": best[who, what].astype(np.int64)})

    return run


def exact_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k highest inner products of every query.

    vectors(vec_id, vector) holds arrays of whole numbers; is_query picks the queries among its rows. A query
    meets every row but itself; ties go to the smaller vec_id. Rows where vec_id, the vector or a component is
    null, and empty vectors, take no part; shorter vectors count as ending in zeros. Rows that share a vec_id
    are separate queries and candidates. Scores must fit a long.

    Query groups meet chunks of vectors, so the work is that of the queries against all rows, minus what the
    bounds save; each meeting returns few rows, as the k-th score near a query's own place already bounds it.
    """
    usable = vectors.where("vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    rows = materialize(usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"),
                                     F.coalesce(is_query, F.lit(False)).alias("asked"), F.monotonically_increasing_id().alias("number")), "vectors")
    chunks = materialize(rows.mapInArrow(_chunks(k), CHUNK_SCHEMA), "vector-chunks")
    # Every query group goes to every chunk: a stated set of queries against all rows, in blocks.
    slots = max(chunks.count(), 1)
    groups = chunks.where("length(queries) > 0").select("queries", "query_ids", "query_numbers", "floors", F.explode(
        F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
    pairs = groups.join(chunks.select("vectors", "ids", "numbers", F.pmod(F.xxhash64("chunk"), F.lit(slots)).cast("int").alias("slot")), "slot")
    found = pairs.drop("slot").mapInArrow(_search(k), "query_number long, query_id long, vec_id long, score long")
    return found.selectExpr("query_id", "row_number() OVER (PARTITION BY query_number ORDER BY score DESC, vec_id) AS rank",
                            "vec_id", "score").where(F.col("rank") <= k)

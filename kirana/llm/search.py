"""Exact search for the vectors with the largest inner products.

Queries and candidates are cut into tiles, and each pair of tiles is one group of
rows.  A task multiplies its two tiles as matrices, part by part, and hands on
only the best candidates of each query.  These short lists are merged in rounds,
a bounded number at a time, until one list per query is left.

Components are whole numbers, so that scores are exact and equal ones are told
apart by the candidate's id alone.

Defined cases: vectors that are null, empty or hold null or non-finite components
take no part, nor do rows without an id; vectors of different lengths are never
compared; all rows with a query's id are the query itself; repeated queries give
one list each, repeated candidates are ranked row by row; scores beyond 64 bits
become the nearest number that fits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.storage import stored

#: Rows of a tile, and of the parts of two tiles that are multiplied at once.
TILE, PART = 1 << 15, 1 << 11
#: Lists of one query that are merged at a time.
LISTS = 32
#: Key of a candidate that is the query itself.
ITSELF = -2**63
BEST = "query_row long, query_id long, shard long, vec_id long, score long"


def whole_numbers(vector: Column | str, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null where a vector can take no part."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows; double precision serves while no sum can leave its exact range."""
    longest = [np.sqrt((m.astype(np.float64)**2).sum(1).max()) for m in (left, right)]
    if longest[0] * longest[1] < 2.0**52:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return np.clip(left.astype(object) @ right.T.astype(object), -2**63, 2**63 - 1).astype(np.int64)


def ordered_keys(scores: np.ndarray) -> np.ndarray:
    """Numbers that are larger for higher scores and, among equal ones, for earlier columns."""
    n = scores.shape[1]
    if max(int(scores.max()), -int(scores.min())) >= 2**62 // n:
        scores = np.unique(scores, return_inverse=True)[1].reshape(scores.shape)
    return scores * n + np.arange(n)[::-1]


def best_of_tiles(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a tile of candidates for each row of a tile of queries."""
    candidates = candidates.sort_by("vec_id")
    asked, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
    left, right = (t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) for t in (queries, candidates))
    found = []
    for i in range(0, len(asked), PART):
        for j in range(0, len(ids), PART):
            scores = products(left[i:i + PART], right[j:j + PART])
            keys = ordered_keys(scores)
            keys[asked[i:i + PART, None] == ids[j:j + PART]] = ITSELF
            best = np.argpartition(keys, -k, axis=1)[:, -k:] if keys.shape[1] > k else np.tile(np.arange(keys.shape[1]), (len(keys), 1))
            row, place = np.nonzero(np.take_along_axis(keys, best, 1) != ITSELF)
            found.append((row + i, best[row, place] + j, scores[row, best[row, place]]))
    row, place, score = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((place, ~score, row))
    row, place, score = row[order], place[order], score[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, place, score = row[first], place[first], score[first]
    return pa.table({"query_row": queries["row"].to_numpy()[row], "query_id": asked[row],
                     "shard": np.full(len(row), candidates["shard"][0].as_py(), np.int64), "vec_id": ids[place], "score": score})


def search(vectors: DataFrame, is_query: Column, k: int, tile: int = TILE) -> DataFrame:
    """``vectors(vec_id, vector)`` of whole numbers -> ``query_id, rank, vec_id, score``, equal scores by smaller id."""
    rows = stored(vectors.where("vec_id is not null and vector is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("is_query"), F.monotonically_increasing_id().alias("row")), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    tiles, shards = max(1, -(-asked // tile)), max(1, -(-n // tile))

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(number))

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    rows = rows.withColumn("size", F.size("vector"))
    queries = rows.where("is_query").withColumn("tile", dealt(tiles)).withColumn("shard", every(shards))
    candidates = rows.withColumn("is_query", F.lit(False)).withColumn("tile", every(tiles)).withColumn("shard", dealt(shards))

    def compare(cell: pa.Table) -> pa.Table:
        queries, candidates = cell.filter(pc.field("is_query")), cell.filter(~pc.field("is_query"))
        if not len(queries) or not len(candidates):
            return pa.schema([(c, pa.int64()) for c in ("query_row", "query_id", "shard", "vec_id", "score")]).empty_table()
        return best_of_tiles(queries, candidates, k)

    lists = queries.unionByName(candidates).groupBy("size", "tile", "shard").applyInArrow(compare, BEST)
    while True:
        shards = -(-shards // LISTS)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / LISTS))
        best_first = Window.partitionBy("query_row", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` embeddings with the largest inner products for each one whose id is a multiple of ``every``."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", whole_numbers("embedding").alias("vector"))
    return search(vectors, F.col("vec_id") % every == 0, k)

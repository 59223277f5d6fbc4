"""Exact top-k search by inner product over integer vectors, with early dropping of candidates.

Every vector component is a query term.  Per shard of candidates the largest and smallest
value of each term bound what it can add to a score.  For a query, terms are ordered by bound
and split in two: the non-essential ones together can't lift a candidate over the k-th best
score known so far.  All candidates are scored on the essential terms; the others are probed
only for candidates that may still reach the top k.  The shards' results are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

PROBE_TERMS = 8


def shard_top_k(query: np.ndarray, postings: np.ndarray, most: np.ndarray, least: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates of a shard, with their scores, that hold its k best for one query.

    ``postings`` has a row of values for each term and a column for each candidate; ``own``
    marks the candidates that take no part.  Ties with the k-th score are all returned."""
    bounds = np.maximum(query * most, query * least)
    order = np.argsort(-bounds, kind="stable")
    after = np.concatenate([np.cumsum(bounds[order][::-1])[::-1], [0.0]])  # what the terms from here on can add

    def add(terms: np.ndarray) -> np.ndarray:
        return query[terms] @ postings[terms]

    first = add(order[:PROBE_TERMS])
    first[own] = -np.inf
    if len(first) - own.sum() <= k:
        near = np.flatnonzero(~own)
        return near, query @ postings[:, near]
    likely = np.argpartition(-first, k - 1)[:k]
    threshold = (query @ postings[:, likely]).min()
    enough = after < threshold
    essential = max(PROBE_TERMS, int(enough.argmax()) if enough.any() else len(order))
    scores = first + add(order[PROBE_TERMS:essential])
    near = np.flatnonzero(scores + after[min(essential, len(order))] >= threshold)
    scores = scores[near]
    for done in range(essential, len(order), PROBE_TERMS):
        terms = order[done : done + PROBE_TERMS]
        scores = scores + query[terms] @ postings[np.ix_(terms, near)]
        alive = scores + after[done + len(terms)] >= threshold
        near, scores = near[alive], scores[alive]
    return near, scores


def vector_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows (ids, width, components) that hold up to ``size`` vectors each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        rows: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            width = max(map(len, rows))
            matrix = np.zeros((len(rows), width))
            for at, row in enumerate(rows):
                matrix[at, : len(row)] = row
            return pa.RecordBatch.from_pydict({"ids": [ids], "width": [width], "components": [matrix.tobytes()]}, schema=schema)

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(vec_id)
                rows.append(vector.values.to_numpy(zero_copy_only=False))
                if len(ids) == size:
                    yield block()
                    ids, rows = [], []
        if ids:
            yield block()

    schema = pa.schema([("ids", pa.list_(pa.int64())), ("width", pa.int32()), ("components", pa.binary())])
    return vectors.mapInArrow(gather, "ids array<bigint>, width int, components binary")


def top_k_products(vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "vector", shard: int = 4096, query_block: int = 512) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each row of ``queries``:
    (query_id, rank, vec_id, score), ties to the smaller id.

    Components are whole numbers, and scores must stay under 2**53, where doubles are exact.
    Shorter vectors count as padded with zeros.  A row never matches a query of its own id.
    Rows with a null id or vector, or with a null or non-finite component, take no part.
    Queries that share an id are answered together, with the k best pairs of any of them.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~odd & (F.size("vector") > 0))

    shards = vector_blocks(usable(vectors), shard)
    # Blocks hold whatever rows a task reads, so they are written before they get numbers.
    wanted = reliable_checkpoint(vector_blocks(usable(queries), query_block).withColumn("block", F.expr("uuid()")))
    lanes = wanted.count()
    numbers = wanted.select("block", (F.row_number().over(Window.orderBy("block")) - 1).alias("lane"))
    numbered = wanted.join(numbers, "block")
    # Each shard meets each block of queries once; this is the whole query set against all rows.
    met = shards.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)) if lanes else F.array().cast("array<int>")))
    pairs = met.join(numbered.select("lane", F.struct("ids", "width", "components").alias("q")), "lane")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                width = max(pair["width"], pair["q"]["width"])
                postings, asked = np.ascontiguousarray(unpack(pair, width).T), unpack(pair["q"], width)
                ids, most, least = np.array(pair["ids"]), postings.max(axis=1), postings.min(axis=1)
                found = []
                for query_id, query in zip(pair["q"]["ids"], asked):
                    near, scores = shard_top_k(query, postings, most, least, ids == query_id, k)
                    best = np.lexsort((ids[near], -scores))[:k]
                    found.append((np.full(len(best), query_id), ids[near[best]], scores[best].astype(np.int64)))
                columns = [np.concatenate(column) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query_id", "vec_id", "score"])

    found = pairs.repartition("lane", F.xxhash64("ids")).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def unpack(block: dict, width: int) -> np.ndarray:
    rows = np.frombuffer(block["components"]).reshape(-1, block["width"])
    return np.pad(rows, ((0, 0), (0, width - block["width"])))


def embedding_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings, by inner product in steps of 1/256, of every 50th one."""
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double")).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = Tables(spark, folder).embeddings.where(finite).select("vec_id", scaled.alias("vector"))
    return top_k_products(vectors, vectors.where("vec_id % 50 = 0"), 5)

"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function projects a vector on a random Gaussian direction, shifts the
result and cuts the line into steps of equal width; near vectors mostly fall
in the same step.  ``FUNCTIONS`` of them make the bucket of a table.  A query
visits its own bucket of each table and then perturbed ones, in which some
functions are off by one step, in estimated order of success: the nearer the
query lies to a step's edge, the sooner that edge is crossed.  What the tables
find is merged, and distances are computed on the original vectors.

Queries are worked through in blocks of bounded size.  A block's visited
buckets travel to the vectors, which stay where they are read: a task hashes
its vectors, compares those in visited buckets, and passes on only the nearest
ones of each query.  So no bucket is ever gathered, however full it is.

A query that lies far from the rest may find fewer neighbours in its buckets
than asked for.  Such queries are compared with every vector afterwards.

The step's width follows from the distances in a sample of at most
``SAMPLE`` vectors; every vector is hashed.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.config import work_area
from surgeline.llm.frames import table

FUNCTIONS = 8
TABLES = 6
PROBES = 96
WIDTH = 1.5  # of a step, in median distances of two vectors
SAMPLE = 1000
QUERY_BLOCK = 10_000
NEAREST = 10
SEED = 7
FOUND = "query_id long, rank int, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that take part: no null, zero or non-finite vectors."""
    values = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return values.where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


class HashTables:
    """The random functions of all tables."""

    def __init__(self, dimensions: int, width: float):
        draw = np.random.default_rng(SEED)
        self.directions = draw.normal(size=(dimensions, TABLES * FUNCTIONS))
        self.shifts = draw.uniform(0, 1, TABLES * FUNCTIONS)
        self.width = width
        self.factors = draw.integers(1, 1 << 62, FUNCTIONS) | 1

    def steps(self, vectors: np.ndarray) -> np.ndarray:
        """Where each vector lies on each function's line, in steps, by table."""
        return (vectors @ self.directions / self.width + self.shifts).reshape(-1, TABLES, FUNCTIONS)

    def buckets(self, steps: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (np.floor(steps).astype(np.int64) * self.factors).sum(axis=-1)

    def probes(self, steps: np.ndarray) -> list[int]:
        """Buckets of one table that a query visits, likeliest first; ``steps`` is its place there."""
        own, into = int(self.buckets(steps)), steps - np.floor(steps)
        costs = np.concatenate([into ** 2, (1 - into) ** 2])
        moves = [-int(f) for f in self.factors] + [int(f) for f in self.factors]
        order, visited = np.argsort(costs), [own]
        ahead = [(float(costs[order[0]]), (0,))]
        while ahead and len(visited) < PROBES:
            cost, chosen = heapq.heappop(ahead)
            if len({int(order[i]) % FUNCTIONS for i in chosen}) == len(chosen):  # no function moves both ways
                visited.append((own + sum(moves[order[i]] for i in chosen) + (1 << 63)) % (1 << 64) - (1 << 63))
            last = chosen[-1]
            if last + 1 < len(order):
                after = float(costs[order[last + 1]])
                heapq.heappush(ahead, (cost + after, (*chosen, last + 1)))
                heapq.heappush(ahead, (cost + after - float(costs[order[last]]), (*chosen[:-1], last + 1)))
        return visited


def _nearest(shipped, count: int):
    """The nearest candidates of each query among a task's vectors, batch by batch; all are candidates without hash tables."""
    def run(batches):
        tables, ids, queries, visits = shipped.value
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)
        lengths = (queries ** 2).sum(axis=1)
        for batch in batches:
            same = [i for i, n in enumerate(batch.column("size").to_pylist()) if n == queries.shape[1]]
            vectors, names = _matrix(batch.column("vector").take(pa.array(same, pa.int64()))), batch.column("vec_id").to_numpy()[same]
            if not len(names):
                continue
            squares = (vectors ** 2).sum(axis=1)
            met: dict[int, list[np.ndarray]] = {} if tables else {query: [np.arange(len(names))] for query in range(len(ids))}
            for buckets, visiting in zip(tables.buckets(tables.steps(vectors)).T, visits) if tables else ():
                order = np.argsort(buckets, kind="stable")
                found, starts = np.unique(buckets[order], return_index=True)
                for bucket, rows in zip(found.tolist(), np.split(order, starts[1:])):
                    for query in visiting.get(bucket, ()):
                        met.setdefault(query, []).append(rows)
            for query, parts in met.items():
                rows = np.unique(np.concatenate(parts))
                rows = rows[names[rows] != ids[query]]
                if len(rows) > count:  # a first choice by the fast formula, with room for its rounding
                    rough = squares[rows] + lengths[query] - 2 * (vectors[rows] @ queries[query])
                    edge = np.partition(rough, count - 1)[count - 1]
                    rows = rows[rough <= edge + 1e-9 * (lengths[query] + abs(edge) + 1)]
                distances = np.concatenate([best[query][0], np.sqrt(((vectors[rows] - queries[query]) ** 2).sum(axis=1))])
                near = np.concatenate([best[query][1], names[rows]])
                keep = np.lexsort((near, distances))[:count]
                best[query] = distances[keep], near[keep]
        sizes = [len(b[1]) for b in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, sizes)), pa.array(np.concatenate([b[1] for b in best])), pa.array(np.concatenate([b[0] for b in best]))],
                                             names=["query_id", "vec_id", "score"])
    return run


def _blocks(asked: DataFrame):
    """Dimensions, ids and vectors of the queries, in blocks of about ``QUERY_BLOCK``."""
    for dimensions, n in sorted((r["size"], r["count"]) for r in asked.groupBy("size").count().collect()):
        blocks = math.ceil(n / QUERY_BLOCK)
        for block in range(blocks):
            part = asked.where((F.col("size") == dimensions) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).select("vec_id", "vector").distinct().toArrow()
            if len(part):
                yield dimensions, part.column(0).to_numpy(), _matrix(part.column(1).combine_chunks())


def _compare(vectors: DataFrame, blocks, count: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the nearest candidates; ``blocks`` holds what ``_nearest`` needs for each block of queries.

    A block's result is written before the next block is planned, and its
    queries are then freed.
    """
    spark, path = vectors.sparkSession, work_area(vectors.sparkSession, "neighbours")
    spark.createDataFrame([], FOUND).write.parquet(path)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    for block in blocks:
        shipped = spark.sparkContext.broadcast(block)
        near = vectors.mapInArrow(_nearest(shipped, count), "query_id long, vec_id long, score double")
        ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(path)
        shipped.unpersist()
    return spark.read.schema(FOUND).parquet(path)


def search(vectors: DataFrame, queries: DataFrame, count: int = NEAREST, exact: bool = False) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found for each query, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``.  Every query gets ``count``
    neighbours, or all other vectors if there are fewer.  A query is not its
    own neighbour; ties go to the smaller ``vec_id``.  Vectors that are null,
    zero or hold null or non-finite values take no part, and vectors of
    different lengths are never compared.  ``exact`` compares every query with
    every vector, so no neighbour is missed.
    """
    all_vectors, asked = usable(vectors).withColumn("size", F.size("vector")), usable(queries).withColumn("size", F.size("vector"))

    def hashed():
        known: dict[int, HashTables] = {}
        for dimensions, ids, points in _blocks(asked):
            if dimensions not in known:
                sample = _matrix(all_vectors.where(F.col("size") == dimensions).orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE).toArrow().column(0).combine_chunks())
                apart = np.sqrt(((sample[1:] - sample[:-1]) ** 2).sum(axis=1))
                known[dimensions] = HashTables(dimensions, WIDTH * (float(np.median(apart[apart > 0])) if (apart > 0).any() else 1.0))
            tables = known[dimensions]
            visits: list[dict[int, list[int]]] = [{} for _ in range(TABLES)]
            for query, steps in enumerate(tables.steps(points)):
                for at in range(TABLES):
                    for bucket in tables.probes(steps[at]):
                        visits[at].setdefault(bucket, []).append(query)
            yield tables, ids, points, visits

    def whole(rest: DataFrame):
        return ((None, ids, points, None) for _, ids, points in _blocks(rest))

    if exact:
        return _compare(all_vectors, whole(asked), count)
    found = _compare(all_vectors, hashed(), count)
    served = found.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"))
    others = _compare(all_vectors, whole(asked.join(served, "vec_id", "left_anti")), count)
    return found.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(*found.columns).union(others)


def hundredth_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings")
    return search(vectors, vectors.where("vec_id % 100 = 0"))

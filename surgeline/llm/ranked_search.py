"""The best-matching documents of each query text, found without scoring every document.

Each task holds a block of documents as lists, one for each query term, sorted
by impact: what the term adds to a document's score.  For a query all its
lists are read from the top, ever deeper.  What was read of a document gives a
lower bound of its score; the next unread impact of each list where it did not
turn up yet gives the upper bound.  Reading ends once no document whose bounds
still differ can reach or tie with the best, so members, their order and their
scores are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.config import materialize, work_area
from surgeline.llm.frames import slices, table

BEST = 10
# Query terms that are searched for at once, a bound for what is sent to tasks.
TERMS_AT_ONCE = 1_000_000
FIRST_READ = 64
DOCUMENTS_AT_ONCE = 8192

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z is lower-cased.
_plain = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_plain).split()


def _query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and its different terms; rows that repeat an id count as one text."""
    def run(batches):
        for rows in slices(batches, "text"):
            found = [list(set(terms(text))) for text in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("item_id"), pa.array(found, pa.list_(pa.binary()))], names=["item_id", "terms"])

    found = queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).mapInArrow(run, "item_id long, terms array<binary>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)


def _in_parts(items: DataFrame, limit: int) -> Iterator[dict[int | None, list[bytes]]]:
    """The queries in parts of about ``limit`` terms, or one longer query."""
    part, held = {}, 0
    for row in items.toLocalIterator():
        if part and held + len(row.terms) > limit:
            yield part
            part, held = {}, 0
        part[row.item_id] = [bytes(term) for term in row.terms]
        held += len(row.terms)
    if part:
        yield part


def postings(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with terms: ``doc_id``, its ``length`` in terms, and which numbered terms it holds how often."""
    known = documents.sparkSession.sparkContext.broadcast(numbers)

    def run(batches):
        number = known.value.get
        for rows in slices(batches, "text"):
            lengths, found, counts = [], [], []
            for text in rows.column("text").to_pylist():
                words = terms(text)
                held = Counter(map(number, words))
                held.pop(None, None)
                lengths.append(len(words))
                found.append(list(held))
                counts.append(list(held.values()))
            out = [rows.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(out, names=["doc_id", "length", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<long>").where("length > 0")


def bounded_search(lists: list[tuple[int, int]], docs: np.ndarray, impacts: np.ndarray, size: int, best: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Documents of one block that score at least ``least`` and can be among the ``best``, with their exact scores.

    ``lists`` gives where each term's entries start and end in ``docs`` and
    ``impacts``; within a list impacts fall.
    """
    depth = FIRST_READ
    while True:
        read = [(start, min(start + depth, end)) for start, end in lists]
        unread = np.array([impacts[at] if at < end else 0 for (_, at), (_, end) in zip(read, lists)], np.float64)
        seen = np.concatenate([docs[a:b] for a, b in read])
        # Sums of whole numbers far below 2**53, so they are exact.
        lower = np.bincount(seen, np.concatenate([impacts[a:b] for a, b in read]), size)
        upper = lower + unread.sum() - np.bincount(seen, np.repeat(unread, [b - a for a, b in read]), size)
        bar = max(least, np.partition(lower, size - best)[size - best]) if size > best else least
        if not np.any((upper >= bar) & (upper > lower)):
            found = np.flatnonzero(lower >= bar)
            return found, lower[found].astype(np.int64)
        depth *= 2


def _search_blocks(shared, total_documents: int, total_terms: int, best: int):
    """Task: search each block of documents, carrying the best of each query from block to block."""
    def run(batches):
        queries, weights = shared.value
        top = {item: [] for item in queries}  # (-score, no id, doc_id), in order
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                rows = batch.slice(start, DOCUMENTS_AT_ONCE)
                ids, size = rows.column("doc_id").to_pylist(), rows.num_rows
                term, count = (np.asarray(rows.column(name).flatten()) for name in ("terms", "counts"))
                doc = np.repeat(np.arange(size), np.diff(np.asarray(rows.column("terms").offsets)))
                damping = 10 + 90 * np.asarray(rows.column("length")) * total_documents // total_terms
                impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[doc]))
                order = np.lexsort((-impact, term))
                doc, impact, starts = doc[order], impact[order], np.searchsorted(term[order], np.arange(len(weights) + 1))
                for item, wanted in queries.items():
                    lists = [(a, b) for a, b in zip(starts[wanted].tolist(), starts[wanted + 1].tolist()) if a < b]
                    if lists:
                        held = top[item]
                        found, scores = bounded_search(lists, doc, impact, size, best, -held[-1][0] if len(held) == best else 1)
                        new = [(-score, ids[at] is None, ids[at] or 0) for at, score in zip(found.tolist(), scores.tolist())]
                        top[item] = sorted(held + new)[:best]
        out = [(item, None if missing else doc_id, -score) for item, held in top.items() for score, missing, doc_id in held]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*out)] if out else [pa.array([], pa.int64())] * 3, names=["item_id", "doc_id", "score"])
    return run


def search(documents: DataFrame, queries: DataFrame, best: int = BEST, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of each query with a score above 0.

    A term weighs more the fewer documents hold it, and counts more the oftener
    it stands in a document and the shorter that is.  Equal scores go by
    ascending ``doc_id``, documents without one last.  Texts that are null or
    without terms match nothing.  Queries that repeat an ``item_id`` are one
    query with the terms of all; documents that repeat are each ranked.  Only
    ``item_id``, ``doc_id`` and ``text`` are read.

    Queries are taken in parts of ``terms_at_once`` terms; each part's result
    is written before the next one starts.
    """
    spark = documents.sparkSession
    path = work_area(spark, "ranked")
    spark.createDataFrame([], "item_id long, doc_id long, score long").write.parquet(path)
    for part in _in_parts(materialize(_query_terms(queries), "query-terms"), terms_at_once):
        numbers = {term: at for at, term in enumerate(sorted({term for wanted in part.values() for term in wanted}))}
        index = materialize(postings(documents, numbers), "postings")
        n, total = index.agg(F.count("*"), F.sum("length")).first()
        if not n:
            break
        holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most one row for each term of the part
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(at, 0) + 1))) for at in range(len(numbers))], np.int64)
        shared = spark.sparkContext.broadcast(({item: np.array(sorted(numbers[t] for t in wanted)) for item, wanted in part.items()}, weights))
        index.mapInArrow(_search_blocks(shared, n, total, best), "item_id long, doc_id long, score long").write.mode("append").parquet(path)
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return spark.read.parquet(path).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-matching documents of every benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

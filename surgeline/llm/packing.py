"""Pack tokenised documents into sequences of a fixed length with little padding.

A cutting-stock problem solved by column generation.  Documents are cut into
full sequences and one rest each.  The histogram of the rests' lengths, in
steps of ``STEP`` tokens, is all that the plan needs, and its size does not
depend on the corpus.  A linear program chooses how often to use each pattern
(a multiset of lengths that fits a sequence); knapsack dynamic programming
over the program's prices finds the next pattern worth adding, until none is.
Whole uses of each pattern are kept, and what rounding leaves over is packed
largest first.

The pieces of each length are ranked, and the ranks are dealt to the patterns
in order, so every piece finds its sequence by itself.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.config import materialize
from surgeline.llm.frames import slices, table, whole_text, with_columns
from surgeline.llm.tokens import encoder, vocabulary

CAPACITY = 2048
STEP = 8
TOLERANCE = 2e-3  # of the plan's sequences above the least possible number
END = 1
JOINED = 2048  # pieces of one size and task that are joined together
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, size int, nth long"


def _pieces(content, capacity: int, end: int, keep_ids: bool):
    """Tokenise, cut, and number the pieces of each size within a task."""
    closing = np.array([end], "<u4").tobytes()

    def run(batches):
        task, seen = TaskContext.get().partitionId(), {}
        for part in slices(batches, "text"):
            rows = []
            for doc, raw in zip(part.column("doc_id").to_pylist(), encoder(content.value).encode(part.column("text").to_pylist())):
                raw += closing
                total = len(raw) // 4
                for start in range(0, total, capacity):
                    ids = raw[4 * start:4 * (start + capacity)]
                    size = -(-len(ids) // (4 * STEP))
                    nth = seen[size] = seen.get(size, -1) + 1
                    rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, task, size, nth, *((ids,) if keep_ids else ())))
            columns = list(zip(*rows))
            types = [pa.int64()] * 5 + [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "size", "nth", "ids"][:len(columns)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
    return run


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack by dynamic programming: the most valuable multiset of ``sizes`` within ``capacity``."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value[room], last[room] = value[room - 1], -1
        if fits:
            gains = value[room - sizes[:fits]] + prices[:fits]
            pick = int(gains.argmax())
            if gains[pick] > value[room] + 1e-12:
                value[room], last[room] = gains[pick], pick
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= int(sizes[last[room]])
    return float(value[capacity]), pattern


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern (``{size: count}``), so that every counted piece has a place."""
    sizes = np.array(sorted(size for size, n in histogram.items() if n), np.int64)
    if not len(sizes):
        return []
    demand = np.array([histogram[int(size)] for size in sizes], float)
    # Start from sequences of equal pieces; each step swaps one column of the basis.
    patterns, costs = np.diag(capacity // sizes).astype(float), np.ones(len(sizes))
    inverse, uses = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns)
    bound = demand @ sizes / capacity
    for _ in range(40 * len(sizes)):
        prices = costs @ inverse
        lowest = int(prices.argmin())
        if prices[lowest] < -1e-9:  # a place left empty is no fault
            cost, pattern = 0.0, -np.eye(len(sizes))[lowest]
        else:
            cost = 1.0
            worth, pattern = best_pattern(prices, sizes, capacity)
            bound = max(bound, costs @ uses / worth)  # no packing can use fewer sequences than this
            if costs @ uses <= max(bound * (1 + TOLERANCE), bound + 0.5) or worth <= 1 + 1e-9:
                break
        change = inverse @ pattern
        rising = change > 1e-9
        if not rising.any():
            break
        ratio = np.where(rising, uses / np.where(rising, change, 1), np.inf)
        out = int(ratio.argmin())
        least = ratio[out]
        uses = np.maximum(uses - least * change, 0)
        uses[out], patterns[:, out], costs[out] = least, pattern, cost
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    uses = uses * costs
    chosen, left = [], demand.astype(np.int64)
    for i in np.argsort(-uses):
        pattern = patterns[:, i].astype(np.int64)
        held = pattern > 0
        times = int(min(np.floor(uses[i] + 1e-6), (left[held] // pattern[held]).min())) if held.any() else 0
        if times > 0:
            chosen.append((times, {int(s): int(n) for s, n in zip(sizes[held], pattern[held])}))
            left = left - times * pattern
    while left.any():  # what rounding left over: fill each sequence with the largest that fits
        room, filled = capacity, {}
        for i in range(len(sizes) - 1, -1, -1):
            n = int(min(left[i], room // sizes[i]))
            if n:
                filled[int(sizes[i])] = n
                room -= n * int(sizes[i])
        times = min(int(left[i] // filled[int(s)]) for i, s in enumerate(sizes) if int(s) in filled)
        for i, s in enumerate(sizes):
            left[i] -= times * filled.get(int(s), 0)
        chosen.append((times, filled))
    return chosen


def _deal(chosen: list[tuple[int, dict[int, int]]]):
    """Give each piece, by size and rank, its sequence."""
    dealt, sequence, rows = {}, 0, []
    for times, pattern in chosen:
        for size, n in pattern.items():
            rows.append((size, dealt.get(size, 0), sequence, n))
            dealt[size] = dealt.get(size, 0) + times * n
        sequence += times
    rows.sort()
    sizes, firsts, sequences, each = (np.array(c, np.int64) for c in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 4
    keys = (sizes << 44) + firsts

    def run(batches):
        for batch in batches:
            size, rank = batch.column("size").to_numpy().astype(np.int64), batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (size << 44) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequences[at] + (rank - firsts[at]) // each[at])], names=[*batch.schema.names, "sequence_id"])
    return run


def pack(documents: DataFrame, capacity: int = CAPACITY, end: int = END, keep_ids: bool = False, tokenizer_folder: str | None = None) -> DataFrame:
    """Place every token of ``documents`` (``doc_id``, ``text``) in one sequence of at most ``capacity`` tokens.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``, with ``ids`` (little-endian unsigned 32-bit
    integers) if ``keep_ids``.  Each document ends with the id ``end``; null
    and empty texts have only that.  ``capacity`` is a multiple of ``STEP``.
    """
    spark = documents.sparkSession
    content = spark.sparkContext.broadcast(vocabulary(tokenizer_folder))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    pieces = materialize(rows.mapInArrow(_pieces(content, capacity, end, keep_ids), PIECE + (", ids binary" if keep_ids else "")), "pieces")
    counts = pieces.groupBy("size", "task").agg(F.count("*").alias("n"))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}  # capacity / STEP rows at most
    before = counts.select("size", "task", (F.sum("n").over(Window.partitionBy("size").orderBy("task")) - F.col("n")).alias("before"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / JOINED))).alias("block"))
    # A task has many full sequences; in blocks they don't all meet in one task of the join.
    ranked = (pieces.withColumn("block", F.floor(F.col("nth") / JOINED)).join(before, ["size", "task", "block"])
              .withColumn("rank", F.col("before") + F.col("nth")).drop("task", "nth", "before", "block"))
    placed = ranked.mapInArrow(_deal(plan(histogram, capacity // STEP)), with_columns(ranked, sequence_id="long"))
    ahead = Window.partitionBy("sequence_id").orderBy("size", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("size", "rank")


def sequences(packed: DataFrame, capacity: int = CAPACITY, padding: int = 0) -> DataFrame:
    """``sequence_id, ids`` from pieces packed with their ids: whole sequences, filled up with ``padding``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.concat(F.lit(b""), F.array_join(F.transform(parts, lambda p: F.hex(p["ids"])), "").cast("string"))
    filler = np.array([padding], "<u4").tobytes().hex().upper()
    return packed.groupBy("sequence_id").agg(F.unhex(F.rpad(joined.cast("string"), capacity * 8, filler)).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in the packed sequences."""
    return pack(table(spark, folder, "documents"))

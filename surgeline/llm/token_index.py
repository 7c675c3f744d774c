"""Token ids in binary shards with constant-time access by document key.

A shard is one row of a Parquet table, so Spark's writers commit it once even
if a task is repeated, and any store that Spark reaches can hold it:

* ``payload``: the ids of its documents, one after another, as raw unsigned
  little-endian integers of ``width`` bytes;
* ``keys`` and ``offsets``: the documents' keys in ascending order, and where
  each one's ids start, in ids (with one more offset at the end);
* ``moves``, ``slots`` and ``marks``: a minimal perfect hash of the different
  keys.  A key's bucket names a displacement, the displacement gives its slot,
  and the slot holds the document's number and a fingerprint of the key, which
  tells a key that the shard lacks.

Shards hold ascending ranges of keys, about ``SHARD_IDS`` ids each.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.config import work_area
from surgeline.llm.frames import slices, table, whole_text
from surgeline.llm.tokens import encoder, vocabulary

END = 2
SHARD_IDS = 1 << 20
KEYS_PER_BUCKET = 4
SHARD = ("part int, shard int, width int, ids long, keys array<long>, offsets array<long>, "
         "moves array<int>, slots array<int>, marks array<int>, payload binary")
MASK = (1 << 64) - 1


def _mix(key: int, seed: int) -> int:
    """64 well-mixed bits of a key and a seed."""
    x = (key + (seed + 1) * 0x9E3779B97F4A7C15) & MASK
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & MASK
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & MASK
    return x ^ (x >> 31)


def _mark(key: int) -> int:
    return _mix(key, -2) >> 33


def _mix_all(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """``_mix`` of every one of some unsigned keys with every seed, a row for each key."""
    x = keys[:, None] + (seeds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def perfect_hash(keys: list[int]) -> tuple[list[int], list[int]]:
    """Displacements by bucket, and the number of the key in each slot, for different keys.

    Buckets are placed largest first; one with a single key takes any free
    slot and names it directly, as a negative displacement.  The last buckets
    with more find few slots free and need thousands of tries, so these are made
    many at a time.
    """
    size = len(keys)
    buckets: list[list[int]] = [[] for _ in range(-(-size // KEYS_PER_BUCKET))]
    for number, key in enumerate(keys):
        buckets[_mix(key, -1) % len(buckets)].append(number)
    moves, slots = [0] * len(buckets), np.full(size, -1)
    unsigned = np.array(keys, np.int64).view(np.uint64)
    free = size - 1
    for at in sorted(range(len(buckets)), key=lambda i: -len(buckets[i])):
        bucket = buckets[at]
        if len(bucket) > 1:
            moves[at], taken = _free_slots(unsigned[bucket], slots)
            slots[taken] = bucket
        elif bucket:
            while slots[free] >= 0:
                free -= 1
            slots[free], moves[at] = bucket[0], -free - 1
    return moves, slots.tolist()


def _free_slots(keys: np.ndarray, slots: np.ndarray) -> tuple[int, list[int]]:
    """The smallest seed that gives each key a free slot of its own, and these slots."""
    seed, tries = 0, 16
    while True:
        places = (_mix_all(keys, np.arange(seed, seed + tries, dtype=np.uint64)) % np.uint64(len(slots))).astype(np.int64)
        for column in np.flatnonzero((slots[places] < 0).all(axis=0)).tolist():
            taken = places[:, column].tolist()
            if len(set(taken)) == len(taken):
                return seed + column, taken
        seed, tries = seed + tries, min(tries * 4, 4096)


def find(key: int, moves: list[int], slots: list[int], marks: list[int]) -> int | None:
    """Number of the first document with this key in a shard, or None."""
    if not slots:
        return None
    move = moves[_mix(key, -1) % len(moves)]
    slot = -move - 1 if move < 0 else _mix(key, move) % len(slots)
    return slots[slot] if marks[slot] == _mark(key) else None


def _shards(content, end: int, shard_ids: int):
    closing = np.array([end], "<u4").tobytes()

    def build(part, shard, keys, texts, width):
        offsets = np.concatenate([[0], np.cumsum([len(raw) // 4 for raw in texts])])
        first = {}
        for number, key in enumerate(keys):
            if key is not None:
                first.setdefault(key, number)
        moves, slots = perfect_hash(list(first))
        numbers = list(first.values())
        payload = np.frombuffer(b"".join(texts), "<u4").astype(f"<u{width}").tobytes()
        row = {"part": part, "shard": shard, "width": width, "ids": int(offsets[-1]), "keys": keys, "offsets": offsets.tolist(), "moves": moves,
               "slots": [numbers[s] for s in slots], "marks": [_mark(keys[numbers[s]]) for s in slots], "payload": payload}
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("width", pa.int32()), ("ids", pa.int64()), ("keys", pa.list_(pa.int64())),
            ("offsets", pa.list_(pa.int64())), ("moves", pa.list_(pa.int32())), ("slots", pa.list_(pa.int32())), ("marks", pa.list_(pa.int32())), ("payload", pa.binary())]))

    def run(batches):
        part, shard, keys, texts, held = TaskContext.get().partitionId(), 0, [], [], 0
        tokens = encoder(content.value)
        width = 2 if max(tokens.size, end + 1) <= 1 << 16 else 4
        for rows in slices(batches, "text"):
            for key, raw in zip(rows.column("doc_id").to_pylist(), tokens.encode(rows.column("text").to_pylist())):
                keys.append(key)
                texts.append(raw + closing)
                held += len(raw) // 4 + 1
                if held >= shard_ids:
                    yield build(part, shard, keys, texts, width)
                    shard, keys, texts, held = shard + 1, [], [], 0
        if keys:
            yield build(part, shard, keys, texts, width)
    return run


def write(documents: DataFrame, path: str, end: int = END, shard_ids: int = SHARD_IDS, tokenizer_folder: str | None = None) -> None:
    """Write the ids of all ``documents`` (``doc_id``, ``text``) to ``path``, in ascending order of ``doc_id``.

    Each document ends with the id ``end``; null and empty texts have only
    that.  Rows that repeat a ``doc_id`` are kept, one after another, and the
    key finds the first; rows without one come first and have no key.
    """
    content = documents.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_folder))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_shards(content, end, shard_ids), SHARD).write.parquet(path)


def _spans(batches):
    """Each shard's documents, looked up by key, as slices of its payload."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            keys, offsets, moves, slots, marks = (row.column(n)[0].as_py() for n in ("keys", "offsets", "moves", "slots", "marks"))
            payload, width, part, shard = row.column("payload")[0].as_buffer(), *(row.column(n)[0].as_py() for n in ("width", "part", "shard"))
            out, last, number = [], None, 0
            for at, key in enumerate(keys):
                number = at if key is None or key == last else find(key, moves, slots, marks)
                last = key
                start, stop = offsets[number], offsets[number + 1]
                ids = np.frombuffer(payload, f"<u{width}", stop - start, start * width).astype("<u4")
                out.append((part, shard, key, start, stop - start, zlib.crc32(ids.tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["part", "shard", "doc_id", "at", "n_tokens", "ids_crc32"])


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the shards at ``path``.

    ``start`` counts the ids of all documents before it, in every shard.
    """
    shards = spark.read.parquet(path)
    # One row per written partition is all that is ever ordered as a whole.
    parts = shards.groupBy("part").agg(F.sum("ids").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("ahead"))
    within = shards.select("part", "shard", (F.sum("ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("ids")).alias("inside"))
    before = within.join(parts, "part").select("part", "shard", (F.col("ahead") + F.col("inside")).alias("before"))
    spans = shards.mapInArrow(_spans, "part long, shard long, doc_id long, at long, n_tokens long, ids_crc32 long")
    return spans.join(before, ["part", "shard"]).select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to shards and read them back by key."""
    path = work_area(spark, "token-shards")
    write(table(spark, folder, "documents"), path)
    return read(spark, path)

"""Split a corpus into shards of bounded size by extendible hashing.

A document belongs to the bucket that the first bits of its key's hash name.
All start in one bucket; only a bucket that exceeds the byte limit splits, on
its next bit, so buckets differ in depth.  The directory lists the buckets'
bit prefixes.  It is made from sums by prefix, and has about one entry for
each half limit of corpus, so it stays small beside the data.

Rows that repeat one key have one hash, which no further bit can part.  Such
a bucket overflows: each task that reads some of it deals its rows to parts
of its own, each within the limit.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.config import work_area
from surgeline.llm.frames import extend, slices, table, with_columns

SHARD_BYTES = 32 << 20
BITS = 60  # used of each hash
STEP = 8  # bits by which sums are refined in one pass


def with_size(documents: DataFrame) -> DataFrame:
    """Add ``_bits``, the hash of ``doc_id`` as a number of ``BITS`` bits, and ``n_bytes`` of the text (0 if null)."""
    return documents.withColumns({"_bits": F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long")), 64 - BITS),
                                  "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")})


def directory(sized: DataFrame, limit: int = SHARD_BYTES) -> dict[str, bool]:
    """Bit prefix of every bucket, and whether it overflows for want of more bits.

    ``sized`` has ``_bits`` and ``n_bytes``.  Sums are taken by longer prefixes
    only where a bucket still exceeds the limit.
    """
    rows = sized.select("_bits", "n_bytes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    buckets, large = {}, {"": total}
    depth = 0
    while large:
        depth_next = min(BITS, max(depth + STEP, math.ceil(math.log2(total / limit + 1)) + 3 if depth == 0 else 0))
        if depth:
            heads = rows.sparkSession.createDataFrame([(int(p, 2),) for p in large], "head long")
            rows = rows.join(F.broadcast(heads), F.shiftright("_bits", BITS - depth) == F.col("head"), "left_semi")
        sums = {format(r.prefix, f"0{depth_next}b"): r.n for r in rows.groupBy(F.shiftright("_bits", BITS - depth_next).alias("prefix")).agg(F.sum("n_bytes").alias("n")).collect()}
        by_length = {depth_next: sums}
        for length in range(depth_next - 1, depth - 1, -1):  # sums of shorter prefixes from those of longer ones
            shorter: dict[str, int] = {}
            for prefix, n in by_length[length + 1].items():
                shorter[prefix[:length]] = shorter.get(prefix[:length], 0) + n
            by_length[length] = shorter
        ahead, large = list(large), {}
        while ahead:
            prefix = ahead.pop()
            size = by_length[len(prefix)].get(prefix, 0)
            if size <= limit:
                buckets[prefix] = False
            elif len(prefix) == BITS:
                buckets[prefix] = True
            elif len(prefix) == depth_next:
                large[prefix] = size
            else:
                ahead += [prefix + "0", prefix + "1"]
        depth = depth_next
    return buckets


def shard(documents: DataFrame, limit: int = SHARD_BYTES, found: dict[str, bool] | None = None) -> DataFrame:
    """Add ``shard`` and ``n_bytes`` to ``documents`` (``doc_id``, ``text``); no shard holds more than ``limit`` bytes of text.

    A text longer than the limit has a shard to itself, unless bits run out.
    Rows without ``doc_id`` are hashed alike and treated as one key.  ``found`` is
    the documents' directory, if it is known already.
    """
    sized = with_size(documents)
    found = directory(sized, limit) if found is None else found
    shipped = documents.sparkSession.sparkContext.broadcast((found, sorted({len(p) for p in found})))

    def run(batches):
        buckets, lengths = shipped.value
        task, parts, filled = TaskContext.get().partitionId(), {}, {}
        for batch in slices(batches, "text"):
            names = []
            for bits, size in zip(batch.column("_bits").to_pylist(), batch.column("n_bytes").to_pylist()):
                path = format(bits, f"0{BITS}b")
                prefix = next(path[:n] for n in lengths if path[:n] in buckets)
                if buckets[prefix]:
                    if filled.get(prefix, 0) and filled[prefix] + size > limit:
                        parts[prefix], filled[prefix] = parts.get(prefix, 0) + 1, 0
                    filled[prefix] = filled.get(prefix, 0) + size
                    names.append(f"b{prefix}-{task}-{parts.get(prefix, 0)}")
                else:
                    names.append(f"b{prefix}")
            yield extend(batch.drop_columns(["_bits"]), shard=pa.array(names, pa.string()))

    return sized.mapInArrow(run, with_columns(sized.drop("_bits"), shard="string"))


def write(documents: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write each shard of ``documents`` to a folder of its own under ``path``, with as many tasks as there are buckets."""
    found = directory(with_size(documents), limit)
    shard(documents, limit, found).repartition(len(found), "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents in shards, and read back which one holds each: ``doc_id, shard, n_bytes``."""
    path = work_area(spark, "shards")
    write(table(spark, folder, "documents"), path)
    return spark.read.schema("doc_id long, n_bytes long, shard string").parquet(path).select("doc_id", "shard", "n_bytes")

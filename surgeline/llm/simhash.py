"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half of the
hashes of a text's word shingles.  Documents whose fingerprints differ in few
bits are linked, and linked documents form groups.

Links are found in a segment-popcount embedding.  Each fingerprint becomes a
point whose coordinates are the numbers of set bits in its 32 two-bit
segments.  The Manhattan distance of two points never exceeds the number of
differing bits, so it is a lower bound.  The grid's cells are made of some
coordinates each: with the segments in ``distance + 3`` parts, two points
within ``distance`` agree wholly in at least three parts, so they share the
cell of one of the combinations of three parts.  Points of a cell are compared
by Manhattan distance first and by differing bits after it.

Only different fingerprints are compared, so exact copies cost nothing, and a
cell passes on a spanning forest of its links instead of all pairs.  A cell
with more members than ``cell_limit`` is cut into blocks, and every pair of
blocks is compared in a task of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.config import materialize
from surgeline.llm.components import components
from surgeline.llm.frames import slices, table, whole_text

SHINGLE = 4
DISTANCE = 4
SEED = 42
CELL_LIMIT = 20_000
SMALL_CELL = 48
LOW_BITS = np.uint64(0x5555555555555555)
ONE = np.uint64(1)


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased; 0 if it has no words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), len(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, size) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), last)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, bits`` for every row; ``bits`` is the fingerprint as a signed long."""
    def run(batches):
        for part in slices(batches, "text"):
            found = np.array([fingerprint(text.as_py(), shingle) for text in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def popcounts(bits: np.ndarray) -> np.ndarray:
    """The segment popcounts of fingerprints, each written as that many low bits of its two-bit segment.

    In this spelling the Manhattan distance of two points is the number of
    differing bits of their codes.
    """
    upper = bits >> ONE
    return ((bits | upper) & LOW_BITS) | ((bits & upper & LOW_BITS) << ONE)


def cell_masks(distance: int) -> np.ndarray:
    """Bits that make up each kind of cell: every choice of three of ``distance + 3`` parts of the segments."""
    parts = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(np.arange(32), distance + 3)]
    return np.array([sum(chosen) for chosen in combinations(parts, 3)], np.uint64)


def _cells(distance: int):
    masks = cell_masks(distance)
    salts = np.arange(1, len(masks) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def run(batches):
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            keys = (popcounts(bits)[:, None] & masks) + salts
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(bits.view(np.int64), len(masks)))], names=["cell", "bits"])
    return run


def _near(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs are within ``distance``: the lower bound first, then the differing bits of what it leaves."""
    near = np.bitwise_count(popcounts(left) ^ popcounts(right)) <= distance
    near[near] = np.bitwise_count((left ^ right)[near]) <= distance
    return near


def forest(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked, directly or through others, among different fingerprints."""
    rest, found, by = bits, [], []
    while len(rest):
        ahead, rest = [rest[0]], rest[1:]
        while ahead and len(rest):
            node = ahead.pop()
            near = _near(rest, np.full(1, node), distance)
            if near.any():
                found.append(rest[near])
                by.append(np.full(near.sum(), node))
                ahead.extend(rest[near])
                rest = rest[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *found]), np.concatenate([none, *by])


def _link(distance: int, limit: int):
    """Links within each cell, from rows sorted by cell.

    A cell that exceeds ``limit`` gives a row with only ``cell`` set, and
    its links are left to the caller.
    """
    def emit(cell, a, b):
        return pa.RecordBatch.from_arrays([pa.array([cell] * len(a), pa.int64()), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["cell", "a", "b"])

    none = np.zeros(0, np.uint64)

    def settle(cells, bits):
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(cells)]]))
        for start, size in zip(starts[sizes > SMALL_CELL].tolist(), sizes[sizes > SMALL_CELL].tolist()):
            yield emit(None, *forest(bits[start:start + size], distance))
        small = np.repeat(sizes <= SMALL_CELL, sizes)
        cells, bits = cells[small], bits[small]
        for step in range(1, SMALL_CELL):
            pair = np.flatnonzero(cells[step:] == cells[:-step]) if len(cells) > step else none
            if not len(pair):
                return
            left, right = bits[pair], bits[pair + step]
            near = _near(left, right, distance)
            yield emit(None, left[near], right[near])

    def run(batches):
        cells, bits, over = np.zeros(0, np.int64), none, None
        for batch in batches:
            new, more = batch.column("cell").to_numpy(), batch.column("bits").to_numpy().view(np.uint64)
            if over is not None:  # the rest of a cell that was handed over
                keep = new != over
                new, more = new[keep], more[keep]
                if not len(new):
                    continue
                over = None
            cells, bits = np.concatenate([cells, new]), np.concatenate([bits, more])
            whole = int(np.searchsorted(cells, cells[-1]))
            if len(cells) - whole > limit:
                over = cells[-1]
                yield pa.RecordBatch.from_arrays([pa.array([over], pa.int64()), pa.array([None], pa.int64()), pa.array([None], pa.int64())], names=["cell", "a", "b"])
                yield from settle(cells[:whole], bits[:whole])
                cells, bits = cells[:0], bits[:0]
            elif whole > 1 << 17:
                yield from settle(cells[:whole], bits[:whole])
                cells, bits = cells[whole:], bits[whole:]
        if len(cells):
            yield from settle(cells, bits)
    return run


def links(bits: DataFrame, distance: int = DISTANCE, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """Links ``a, b`` that join up all fingerprints (column ``bits``, different ones) within ``distance`` bits."""
    cells = bits.mapInArrow(_cells(distance), "cell long, bits long")
    found = materialize(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link(distance, cell_limit), "cell long, a long, b long"), "cell-links")
    near = found.where("a is not null").select("a", "b")
    large = found.where("a is null").select("cell")
    if large.isEmpty():
        return near
    members = cells.join(large, "cell")
    blocks = members.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(cell_limit)).cast("int").alias("blocks"))
    # A block meets every other one (and itself) in a group of at most about two blocks.
    dealt = (members.join(blocks, "cell").withColumn("own", F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "bits"))
    crossed = dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link(distance, 1 << 62), "cell long, a long, b long")
    return near.union(crossed.select("a", "b"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, cell_limit: int = CELL_LIMIT) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's
    own one included.  Null and blank texts have fingerprint 0 and are linked
    like any other; rows without ``doc_id`` take part but lend no id.
    """
    marked = materialize(fingerprints(documents, shingle), "fingerprints")
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    rooted = components(links(classes.select("bits"), distance, cell_limit))
    groups = classes.join(rooted, F.col("bits") == F.col("node"), "left").select("bits", "doc_id", F.coalesce("root", "bits").alias("root"))
    lowest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = groups.select("bits", "root").join(lowest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))

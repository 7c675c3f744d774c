"""Find benchmark passages in documents, tolerating substituted words.

Spaced seeds: a mask picks six of nine or ten neighbouring words and ignores
the others, so that a replaced word at an ignored place does not hide a
match.  The picked words of every place of every document are hashed and
joined with those of the benchmark.  Around each hit, the words are compared
place by place: a passage of ``WINDOW`` words of which at least ``SIMILARITY``
are equal is an overlap.  The masks are chosen so that every such passage,
wherever its one or two other words stand, is hit by at least one of them.

Items shorter than the window have masks of their own, made for their number
of words; documents are searched with them only if there are such items.

All of it is DataFrame expressions, so it runs inside generated code; only
places that hit a seed are compared, and only overlaps leave the stage that
reads the documents.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.frames import table

MASKS = ((0, 4, 6, 7, 8, 9), (0, 1, 2, 3, 7, 8))
WINDOW = 13
SIMILARITY = 0.8
SEEDS_PER_BLOCK = 100_000
# Places before and after a seed's first word that a window around it can reach.
BEFORE = WINDOW - 1 - min(mask[-1] for mask in MASKS)
AFTER = WINDOW - 1
# Scripts written without spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def words(text: str) -> Column:
    """Lower-cased runs of letters and digits, single letters in scripts without spaces; none for a null text."""
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), F.lit(rf"[{UNSPACED}]\p{{M}}*|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+"), F.lit(0))


def short_masks(size: int) -> list[tuple[int, ...]]:
    """Masks for an item of ``size`` words, fewer than ``WINDOW``.

    Its words are dealt into two groups more than there may be other words, so
    at least two groups stay whole; each pair of groups is a mask.
    """
    groups = size - math.ceil(size * SIMILARITY) + 2
    return [tuple(at for at in range(size) if at % groups in pair) for pair in combinations(range(groups), 2)]


def _seed(kind: tuple[int, int], mask: tuple[int, ...], place: Column) -> Column:
    """Hash of the words that a mask picks, its first one at ``place``; ``kind`` keeps masks apart."""
    return F.xxhash64(F.lit(kind[0] * WINDOW + kind[1]), *(F.get("words", place + (at - mask[0])) for at in mask))


def _places(rows: DataFrame, sizes: list[int], *keep: str) -> DataFrame:
    """One row for each place of ``words`` and each mask, with those for items of ``sizes`` words: ``place``, ``seed``."""
    masks = {(0, i): mask for i, mask in enumerate(MASKS)} | {(size, i): mask for size in sizes for i, mask in enumerate(short_masks(size))}
    span = min(mask[-1] - mask[0] for mask in masks.values())
    placed = rows.select(*keep, "words", F.explode_outer(F.sequence(F.lit(0), F.greatest(F.size("words") - span - 1, F.lit(0)))).alias("place"))
    return placed.select(*keep, "words", "place", F.explode_outer(F.array(*(_seed(kind, mask, F.col("place")) for kind, mask in masks.items()))).alias("seed"))


def short_sizes(benchmark: DataFrame) -> list[int]:
    """The numbers of words, below ``WINDOW``, that items have."""
    sizes = benchmark.select(F.size(words("text")).alias("size"))
    return sorted(r["size"] for r in sizes.where(F.col("size").between(1, WINDOW - 1)).distinct().collect())


def benchmark_seeds(benchmark: DataFrame, sizes: list[int]) -> DataFrame:
    """``seed, item_id, needed, item_place, around`` for every place of every item; ``sizes`` are those of short items.

    ``around`` holds the words from ``BEFORE`` places ahead of the seed to
    ``AFTER`` behind it, null where the item has none; ``needed`` is the
    number of equal words that makes an overlap.
    """
    items = benchmark.select("item_id", words("text").alias("words")).distinct()
    size = F.size("words")
    placed = _places(items.where(size >= WINDOW), [], "item_id")
    for n in sizes:
        seeds = (F.struct(F.lit(mask[0]).alias("place"), _seed((n, i), mask, F.lit(mask[0])).alias("seed")) for i, mask in enumerate(short_masks(n)))
        placed = placed.union(items.where(size == n).select("item_id", "words", F.inline(F.array(*seeds))))
    return placed.select(
        "seed", "item_id", F.ceil(F.least(size, F.lit(WINDOW)) * SIMILARITY).cast("int").alias("needed"), F.col("place").alias("item_place"),
        F.array(*(F.when(F.col("place") + at >= 0, F.get("words", F.col("place") + at)) for at in range(-BEFORE, AFTER + 1))).alias("around")).distinct()


def _equal_places() -> Column:
    """A bit for each place around a hit at which document and item have the same word."""
    def bit(at: int) -> Column:
        here = F.when(F.col("place") + at >= 0, F.get("words", F.col("place") + at)) if at < 0 else F.get("words", F.col("place") + at)
        return F.when(here == F.get("around", F.lit(at + BEFORE)), F.lit(1 << (at + BEFORE))).otherwise(0)
    return reduce(Column.__add__, (bit(at) for at in range(-BEFORE, AFTER + 1)))


def overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, equal_words`` for every document that holds a passage of a benchmark item.

    ``first_word`` is where in the document the first overlap's seed stands
    and ``equal_words`` the most equal words in one window.  Items of fewer
    words than the window must have the same share of their words equal; those
    under five words are found only whole.  Null and empty texts overlap with
    nothing.

    The benchmark's seeds are broadcast in blocks of ``SEEDS_PER_BLOCK``; a
    larger benchmark takes more passes over the documents, not more memory.
    """
    sizes = short_sizes(benchmark)
    seeds = benchmark_seeds(benchmark, sizes)
    blocks = max(1, math.ceil(seeds.count() / SEEDS_PER_BLOCK))
    places = _places(documents.select("doc_id", words("text").alias("words")), sizes, "doc_id")
    windows = [((1 << WINDOW) - 1) << start for start in range(BEFORE + 1)]
    found = None
    for block in range(blocks):
        part = F.broadcast(seeds.where(F.pmod(F.col("seed"), F.lit(blocks)) == block) if blocks > 1 else seeds)
        hits = places.join(part, "seed")
        same = hits.select("doc_id", "item_id", "place", "needed", _equal_places().alias("same"))
        equal = same.select("doc_id", "item_id", "place", "needed", F.greatest(*(F.bit_count(F.col("same").bitwiseAND(window)) for window in windows)).alias("equal"))
        found = equal if found is None else found.union(equal)
    # Judged after the aggregation: earlier, the comparison would be repeated within the join's condition.
    return (found.groupBy("doc_id", "item_id")
            .agg(F.min(F.when(F.col("equal") >= F.col("needed"), F.col("place"))).alias("first_word"), F.max("equal").cast("int").alias("equal_words"))
            .where("first_word is not null"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items found in each."""
    return overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

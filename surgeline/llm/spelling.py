"""Words that differ from another in one letter, and the usual form of each.

Two tries hold all words, one from their beginnings and one from their ends.
A word is a path in both, so each place in it is a pair of nodes: what stands
before it and what stands after it.  Two words that share the pair around a
skipped letter differ in that letter; a word whose pair around a gap is another
one's pair around a skipped letter lacks that letter.  So exact neighbours meet
at equal pairs of integers, and no two words are ever compared.

A node's number is a 64-bit hash of its path, which every task works out by
itself, so that no task needs the tries.  Two pairs are only confused if both
parts collide, about once in 10**38 pairs of places.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import materialize
from surgeline.llm.frames import slices

# Letters of the Latin alphabet and its supplement.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
# A form stands at least so many times as often as its variants.
TIMES = 10
WORDS_HELD = 400_000
GAP, SKIP, REPEAT = 0, 1, 2


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of at least ``min_letters`` letters of all whole texts, only A-Z lower-cased."""
    def run(batches):
        find, held = re.compile(f"[{LETTERS}]{{{min_letters},}}").findall, Counter()
        names = ["word", "n"]
        for rows in slices(batches, "text"):
            for text in rows.column("text").to_pylist():
                held.update(find((text or b"").lower().decode("utf-8", "replace")))  # bytes lower-case A-Z alone
            if len(held) > WORDS_HELD:
                yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=names)
                held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=names)

    found = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _nodes(word: str) -> list[int]:
    """Numbers of the trie nodes on a word's path, from the root on."""
    path, out = xxhash.xxh64(), []
    for letter in word:
        out.append(path.intdigest() - (1 << 63))
        path.update(letter.encode("utf-8"))
    return out + [path.intdigest() - (1 << 63)]


def _places(batches):
    """Every gap and every skipped letter of each word, as pairs of nodes.

    Skipping any letter of a double one leaves the same word, so only the first
    of them can stand for a letter that another word lacks.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            before, after, kinds, words, counts = [], [], [], [], []
            for number, word, n in zip(*(column.to_pylist() for column in batch.slice(start, 4096).columns)):
                heads, tails = _nodes(word), _nodes(word[::-1])[::-1]
                size = len(word)
                before += heads + heads[:-1]
                after += tails + tails[1:]
                kinds += [GAP] * (size + 1) + [REPEAT if i and word[i] == word[i - 1] else SKIP for i in range(size)]
                words += [number] * (2 * size + 1)
                counts += [n] * (2 * size + 1)
            yield pa.RecordBatch.from_arrays([pa.array(before, pa.int64()), pa.array(after, pa.int64()), pa.array(kinds, pa.int8()), pa.array(words, pa.int64()), pa.array(counts, pa.int64())],
                                             names=["before", "after", "kind", "id", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """Per word with any near word: ``id``, their number ``n_near``, and ``best``, the count and id of the most frequent.

    ``words`` has ``id, word, n``, with ids in the order of the words.  At most
    one word for each letter of the alphabet meets at a pair of nodes, so all
    groups are small.  Each member needs only the group's size and first two.
    """
    places = words.select("id", "word", "n").mapInArrow(_places, "before long, after long, kind byte, id long, n long")
    pair = Window.partitionBy("before", "after")
    ranked = pair.orderBy(F.desc("n"), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("less"), "id")
    skipped, single = F.col("kind") != GAP, F.col("kind") == SKIP
    met = places.select(
        "id", "kind", entry.alias("entry"),
        F.count_if(skipped).over(ranked).alias("skips"), F.count_if(single).over(ranked).alias("singles"),
        F.first(F.when(skipped, entry), ignorenulls=True).over(ranked).alias("top"),
        F.nth_value(F.when(skipped, entry), 2, ignoreNulls=True).over(ranked).alias("second"),
        F.first(F.when(single, entry), ignorenulls=True).over(ranked).alias("top_single"),
        F.first(F.when(~skipped, entry), ignorenulls=True).over(ranked).alias("gap"))
    other = F.when(F.col("top.id") == F.col("id"), F.col("second")).otherwise(F.col("top"))
    shorter = F.when(single, F.col("gap"))
    near = F.when(skipped, F.col("skips") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).otherwise(F.col("singles"))
    best = F.when(skipped, F.least(other, shorter)).otherwise(F.col("top_single"))
    return (met.select("id", near.alias("near"), best.alias("best")).where("near > 0")
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word in the texts of ``documents``.

    Words are near if they differ by one inserted, deleted or replaced letter.
    ``form`` is a word's most frequent near word (of equal ones, the first in
    code-point order) if that is at least ``times`` times as frequent; ``root``
    is where forms lead in the end, the word itself if it has none.  Null and
    empty texts hold no words; repeated rows count again.  Only ``text`` is
    read.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in circles")
    # Ids rise with the words: partitions are ranges, and ids rise through them.
    words = materialize(word_counts(documents, min_letters, min_count).orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = near_words(words).select("id", "n_near", F.col("best.id").alias("best_id"), (-F.col("best.less")).alias("best_n"))
    usual = F.col("best_n") >= times * F.col("n")
    formed = materialize(words.join(near, "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                              F.when(usual, F.col("best_id")).alias("form_id"), F.when(usual, F.col("best_n")).alias("form_n")), "near-words")
    # Each step doubles how far a word has followed its forms; counts rise tenfold from form to form, so few steps are needed.
    leads = formed.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    while True:
        onward = leads.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        further = materialize(leads.join(onward, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")), "roots")
        leads = further.select("id", "root_id")
        if further.where("moved").isEmpty():
            break
    names = words.select("id", "word")
    return (formed.join(leads, "id", "left")
            .join(names.select(F.col("id").alias("form_id"), F.col("word").alias("form")), "form_id", "left")
            .join(names.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

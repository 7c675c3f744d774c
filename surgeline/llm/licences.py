"""Licence notices in whole texts, by a positional index of their rare words.

Each template has a label, the words of a notice and a mandatory key phrase.
The index lists the rarest words of each key phrase, by inverse document
frequency over the whole corpus, with their places in it.  A text is read
once; only places of indexed words are kept.  Two rare words of a phrase that
point to the same beginning, by their relative places, make a candidate, whose
other words are then verified.  Around a verified phrase, the share of the
notice's words that stand where the template has them, weighted by rarity,
gives the score.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.llm.frames import slices, table, whole_text

# Label, notice, key phrase.
TEMPLATES = (
    ("cc-by", "licensed under cc by", "cc by"),
    ("gpl", "this work is licensed under the gnu general public license", "general public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "distributed under the bsd license", "bsd license"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("permission", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted"),
    ("public-domain", "released into the public domain", "into the public domain"),
)
BASE = ("cc-by", "gpl", "reserved")
# Letters A-Z in lower case; letters, digits and every byte from 128 on stay, all else parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def document_frequencies(documents: DataFrame) -> tuple[dict[bytes, int], int]:
    """In how many of all texts each word of the templates stands, and the number of texts."""
    vocabulary = {word for _, notice, phrase in TEMPLATES for word in split_words(f"{notice} {phrase}")}

    def count(batches):
        seen, texts = dict.fromkeys(vocabulary, 0), 0
        for part in slices(batches, "text"):
            for text in part.column("text"):
                texts += 1
                for word in vocabulary.intersection(split_words(text.as_py())):
                    seen[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(["", *(w.decode() for w in seen)]), pa.array([texts, *seen.values()], pa.int64())], names=["word", "n"])

    rows = documents.select(whole_text().alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {row["word"].encode(): row["n"] for row in rows}
    return counts, counts.pop(b"", 0)


class LicenceIndex:
    """Postings of each key phrase's rarest words."""

    def __init__(self, frequencies: dict[bytes, int], texts: int):
        self.idf = {word: math.log((texts + 1) / (n + 1)) + 1 for word, n in frequencies.items()}
        self.postings, self.indexed = [], set()
        for label, notice, phrase in TEMPLATES:
            words, key = split_words(notice), split_words(phrase)
            places = sorted(range(len(key)), key=lambda i: (-self.idf.get(key[i], 1.0), i))[:2]
            lead = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            self.postings.append((label, words, key, lead, [(key[i], i) for i in places]))
            self.indexed.update(key[i] for i in places)

    def scan(self, text: str) -> tuple[int, dict[str, list[int]], float]:
        """Number of words, verified places of each label, and the best weighted share of a notice."""
        words, places, best = split_words(text), {}, 0.0
        at: dict[bytes, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.indexed:
                at.setdefault(word, []).append(i)
        if not at:
            return len(words), places, best
        for label, notice, key, lead, rare in self.postings:
            starts = None
            for word, place in rare:
                found = {i - place for i in at.get(word, ())}
                starts = found if starts is None else starts & found
                if not starts:
                    break
            verified = sorted(s for s in starts if s >= 0 and words[s:s + len(key)] == key)
            if verified:
                places[label] = verified
                weights = [self.idf.get(word, 1.0) for word in notice]
                for start in verified:
                    begin = start - lead
                    same = sum(w for i, (word, w) in enumerate(zip(notice, weights)) if 0 <= begin + i < len(words) and words[begin + i] == word)
                    best = max(best, min(1.0, same / sum(weights)))
        return len(words), places, best


def scan(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, places, score`` for every row; ``places`` maps each label to where its key phrase begins, in words.

    Null and empty texts have no words, no labels and score 0.
    """
    index = documents.sparkSession.sparkContext.broadcast(LicenceIndex(*document_frequencies(documents)))

    def run(batches):
        for part in slices(batches, "text"):
            found = [index.value.scan(text.as_py()) for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([list(f[1].items()) for f in found], pa.map_(pa.string(), pa.list_(pa.int64()))),
                                              pa.array([f[2] for f in found], pa.float64())], names=["doc_id", "n_words", "places", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_words long, places map<string, array<bigint>>, score double")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the three base phrases."""
    base = F.flatten(F.array(*(F.coalesce(F.get(F.array(F.col("places")[label]), F.lit(0)), F.array().cast("array<bigint>")) for label in BASE)))
    labels = F.array_sort(F.map_keys("places"))
    return scan(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base).alias("first_word"), F.array_max(base).alias("last_word"),
        F.array_join(F.filter(labels, lambda name: name.isin(*BASE)), ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), "score")

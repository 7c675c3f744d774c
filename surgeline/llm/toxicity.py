"""Toxicity scores from two class-conditional Kneser-Ney language models.

Each class (toxic, ordinary) has a model of the next byte after four bytes of
lower-cased text.  Both models back off to one shared distribution, made of
Kneser-Ney continuation counts over the whole corpus, so that an expression
that is rare in either class gets the same smoothing in both and does not
speak for one of them by chance.

A text is scored by the length-normalised difference of the two
log-likelihoods: over the whole text, and over its most toxic passage of
``PASSAGE`` bytes, since a few insults in a long text would otherwise vanish
in the average.  An n-gram that stands before the same seven bytes again
counts once, so repeated words and lines add nothing.  A logistic curve over these two figures and the
text's length, fitted on labelled rows that the counts have not seen, turns
them into a score from 0 to 1.

Counts are only kept for contexts that labelled rows hold: after any other one
both models give the same probability, whatever follows.  So the labelled
rows bound the model's size, while its shared counts cover the whole corpus.

Labels are read from at most ``fit_rows`` labelled documents, chosen by a hash
of their id; three quarters of these give the class counts, one quarter the
curve.  The corpus statistics cover every document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.config import materialize
from surgeline.llm.frames import extend, slices, table, whole_text, with_columns

FIT_ROWS = 20_000
PASSAGE = 60
DISCOUNT = 0.75
# Hashed count tables have this many slots for each key, so that few keys meet
# in one however many there are, and at least ``LEAST_SLOTS``.
SLOTS_EACH = 8
LEAST_SLOTS = 1 << 19


@dataclass
class ToxicityModel:
    """Hashed counts of both classes, the shared backoff, and the curve's weights.

    ``shipped`` is the model without its curve, sent to executors once.
    """

    grams: np.ndarray  # [class, slot] count of an n-gram
    totals: np.ndarray  # [class, slot] count of a context
    kinds: np.ndarray  # [class, slot] different bytes seen after a context
    shared: np.ndarray  # [slot] probability of a byte after three bytes, in the whole corpus
    weights: np.ndarray
    share: float  # of toxic rows among the labelled ones
    shipped: Broadcast | None = None

    def features(self, text: str) -> tuple[float, float, float]:
        """Normalised log-likelihood difference of the text and of its most toxic passage, and the log length."""
        codes = gram_codes(text)
        if not len(codes):
            return 0.0, 0.0, 0.0
        first = _first_places(codes)
        codes = codes[first]
        gram, context = codes % self.grams.shape[1], (codes >> 8) % self.totals.shape[1]
        shared = self.shared[(codes & 0xFFFFFFFF) % len(self.shared)]
        logs = []
        for side in (0, 1):
            total, kinds = self.totals[side][context], self.kinds[side][context]
            seen = np.maximum(self.grams[side][gram] - DISCOUNT, 0) + DISCOUNT * kinds * shared
            logs.append(np.log(np.where(total > 0, seen / np.maximum(total, 1), shared) + 1e-9))
        difference = np.zeros(first.max() + 1)
        difference[first] = logs[1] - logs[0]
        running = np.concatenate([[0.0], np.cumsum(difference)])
        passage = (running[PASSAGE:] - running[:-PASSAGE]).max() if len(running) > PASSAGE else running[-1]
        return running[-1] / len(first), passage / PASSAGE, math.log(first.max() + 2)


def curve_score(features: tuple[float, float, float], weights: np.ndarray, share: float) -> float:
    """The score from 0 to 1; without a fitted curve, the share of toxic rows."""
    if not len(weights):
        return share
    at = float(weights[0] + np.dot(weights[1:], features))
    return 1 / (1 + math.exp(-min(max(at, -40.0), 40.0)))


def slots_for(keys: int) -> int:
    """A prime number of slots for so many keys."""
    size = max(LEAST_SLOTS, SLOTS_EACH * keys) | 1
    while any(size % divisor == 0 for divisor in range(3, math.isqrt(size) + 1, 2)):
        size += 2
    return size


def gram_codes(text: str) -> np.ndarray:
    """Every run of five bytes of a lower-cased text as one number; the text is led in by line ends."""
    raw = np.frombuffer(b"\n\n\n\n" + text.lower().encode("utf-8", "replace"), np.uint8).astype(np.int64)
    n = len(raw) - 4
    codes = np.zeros(n, np.int64)
    for j in range(5):
        codes = (codes << 8) | raw[j:j + n]
    return codes


def _first_places(codes: np.ndarray) -> np.ndarray:
    """Where each n-gram stands for the first time before the same seven bytes."""
    after = np.concatenate([codes, np.full(7, codes[-1])])
    n = len(codes)
    with np.errstate(over="ignore"):
        runs = codes * 0x9E3779B97F4A7C1 + after[5:n + 5] * 0x632BE59BD9B4E01 + after[7:n + 7] * 0x2545F4914F6CDD1
    return np.unique(runs, return_index=True)[1]


def _count_grams(labelled):
    """Per slice of documents and class: n-grams and how often they stand there (class -1: no label)."""
    def count(batches):
        known = labelled.value
        for part in slices(batches, "text"):
            groups: dict[int, list[np.ndarray]] = {}
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                groups.setdefault(known.get(doc, -1), []).append(gram_codes(text))
            for side, codes in groups.items():
                found, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), side, np.int32)), pa.array(n.astype(np.int64))],
                                                 names=["gram", "side", "n"])
    return count


def _dense(rows: DataFrame, slots: int, *names: str) -> list[np.ndarray]:
    """Collect a table with one row per slot into arrays of ``slots`` numbers."""
    got = rows.toArrow()
    at = got.column("slot").to_numpy()
    out = []
    for name in names:
        values = np.zeros(slots, np.float32)
        values[at] = got.column(name).to_numpy()
        out.append(values)
    return out


def remainder(doc_id: Column) -> Column:
    """crc32 of the id's decimal text, modulo 5: rows at 0 are held out from all fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def fit(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit both class models, the shared backoff and the score's curve.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; other values are ignored).  If either class has no
    labelled rows, every text gets the share of toxic rows as its score
    (0 without any labels).
    """
    spark = documents.sparkSession
    usable = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"), remainder(F.col("doc_id")).alias("part"))
              .where("toxic in (0, 1) and part > 0").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(fit_rows).collect())
    counted = {r.doc_id: r.toxic for r in usable if r.part < 4}
    judged = {r.doc_id: r.toxic for r in usable if r.part == 4}
    share = sum(r.toxic for r in usable) / len(usable) if usable else 0.0
    texts = documents.select("doc_id", whole_text().alias("text"))
    grams = materialize(texts.mapInArrow(_count_grams(spark.sparkContext.broadcast(counted)), "gram long, side int, n long")
                        .groupBy("gram").agg(*(F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0)).alias(name)
                                               for side, name in ((0, "ordinary"), (1, "toxic")))), "toxicity-grams")
    classed = grams.where("toxic + ordinary > 0")
    held = classed.agg(F.count("*").alias("grams"), F.count_distinct(F.shiftright("gram", 8)).alias("contexts")).first()
    gram_slots, context_slots = slots_for(held.grams), slots_for(held.contexts)
    # Shared backoff: in how many contexts each run of four bytes stands, in the whole corpus.
    run = F.col("gram").bitwiseAND(0xFFFFFFFF)
    wanted = classed.select(F.shiftright("gram", 8).bitwiseAND(0xFFFFFF).alias("context")).distinct()
    spread = materialize(grams.groupBy(run.alias("run")).agg(F.count("*").alias("kinds")).withColumn("context", F.shiftright("run", 8))
                         .join(wanted, "context", "left_semi"), "toxicity-backoff")
    run_slots = slots_for(spread.count())
    contexts = spread.groupBy("context").agg(F.sum("kinds").alias("n"))
    slot = (F.col("run") % run_slots).alias("slot")
    runs, totals = _dense(spread.join(contexts, "context").groupBy(slot).agg(F.sum("kinds").alias("kinds"), F.max("n").alias("n")), run_slots, "kinds", "n")
    shared = ((runs + 0.01) / (totals + 2.56)).astype(np.float32)
    counts = _dense(classed.groupBy((F.col("gram") % gram_slots).alias("slot")).agg(F.sum("ordinary").alias("a"), F.sum("toxic").alias("b")), gram_slots, "a", "b")
    after = _dense(classed.groupBy((F.shiftright("gram", 8) % context_slots).alias("slot"))
                   .agg(F.sum("ordinary").alias("a"), F.sum("toxic").alias("b"), F.count_if(F.col("ordinary") > 0).alias("c"), F.count_if(F.col("toxic") > 0).alias("d")),
                   context_slots, "a", "b", "c", "d")
    model = ToxicityModel(np.stack(counts), np.stack(after[:2]), np.stack(after[2:]), shared, np.zeros(0), share)
    model.shipped = spark.sparkContext.broadcast(replace(model))
    if set(counted.values()) == {0, 1} and set(judged.values()) == {0, 1}:
        model.weights = _curve(texts, model, judged)
    return model


def _curve(texts: DataFrame, model: ToxicityModel, judged: dict[int, int]) -> np.ndarray:
    """Weights of the logistic curve, from labelled rows that the counts have not seen."""
    spark = texts.sparkSession
    shipped, chosen = model.shipped, spark.sparkContext.broadcast(judged)

    def measure(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            keep = [i for i, doc in enumerate(ids) if doc in chosen.value]
            rows = [(*shipped.value.features(batch.column("text")[i].as_py()), chosen.value[ids[i]]) for i in keep]
            yield pa.RecordBatch.from_arrays([pa.array([float(r[k]) for r in rows], pa.float64()) for k in range(4)], names=["whole", "passage", "length", "toxic"])

    got = texts.mapInArrow(measure, "whole double, passage double, length double, toxic double").toArrow()
    found, truth = np.column_stack([got.column(i).to_numpy() for i in range(3)]), got.column(3).to_numpy()
    middle, spread = found.mean(axis=0), found.std(axis=0) + 1e-9
    rows = np.column_stack([np.ones(len(found)), (found - middle) / spread])
    weights = np.zeros(rows.shape[1])
    for _ in range(50):  # Newton's method, slightly regularised
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.02 * np.eye(len(weights)), rows.T @ (truth - p) - 0.02 * weights)
        weights = weights + step
    return np.concatenate([[weights[0] - (weights[1:] * middle / spread).sum()], weights[1:] / spread])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to rows with a ``text``.

    Null texts are scored as empty ones.  Columns named like the new ones are replaced.
    """
    shipped, weights, share = model.shipped, model.weights, model.share

    def run(batches):
        for batch in batches:
            scores = [curve_score(shipped.value.features(text.as_py() or ""), weights, share) for text in batch.column("text")]
            yield extend(batch, score=pa.array(scores, pa.float64()), predicted=pa.array([int(s >= 0.5) for s in scores], pa.int32()))

    return documents.mapInArrow(run, with_columns(documents, score="double", predicted="int"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = score(documents, fit(documents, table(spark, folder, "labels")))
    return scored.select("doc_id", (remainder(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")

"""Toxicity probabilities, neighbour recall and shards against plain computations."""

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from surgeline.llm import neighbours, sharding, toxicity


def test_probabilities_equal_plain_kneser_ney(spark):
    # Made up for the test; "grumf" stands for an insult.
    texts = {i: f"you {'grumf' if i % 3 == 0 else 'friend'} number {'one two three four'.split()[i % 4]} of {i % 7}" for i in range(60)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(50)], "doc_id long, toxic int")
    parts = {r.doc_id: r.part for r in documents.select("doc_id", toxicity.remainder(F.col("doc_id")).alias("part")).collect()}
    model = toxicity.fit(documents, labels)
    grams, contexts = {i: toxicity.gram_codes(text).tolist() for i, text in texts.items()}, defaultdict(set)
    for codes in grams.values():
        for gram in codes:
            contexts[gram & 0xFFFFFFFF].add(gram >> 32)
    spread = Counter()
    for run, before in contexts.items():
        spread[run >> 8] += len(before)
    classed = [Counter(g for i in range(50) if 0 < parts[i] < 4 and (i % 3 == 0) == side for g in grams[i]) for side in (False, True)]

    def probability(gram, counts):
        shared = (len(contexts[gram & 0xFFFFFFFF]) + 0.01) / (spread[(gram & 0xFFFFFFFF) >> 8] + 2.56)
        after = [n for other, n in counts.items() if other >> 8 == gram >> 8]
        return (max(counts[gram] - 0.75, 0) + 0.75 * len(after) * shared) / sum(after) if after else shared

    for text in (texts[0], texts[1], "you grumf"):
        codes = toxicity.gram_codes(text).tolist()
        wanted = sum(math.log(probability(g, classed[1]) + 1e-9) - math.log(probability(g, classed[0]) + 1e-9) for g in codes) / len(codes)
        assert math.isclose(model.features(text)[0], wanted, rel_tol=1e-3, abs_tol=1e-4), text


def test_recall_on_given_vectors_and_exact_search(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    queries = vectors.where("vec_id % 100 = 0")
    rows = neighbours.usable(vectors).toPandas()
    points, ids = np.array(rows.vector.tolist()), rows.vec_id.to_numpy()
    wanted = set()
    for query in np.flatnonzero(ids % 100 == 0):
        apart = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        wanted |= {(ids[query], ids[at]) for at in np.lexsort((ids, apart))[:10]}
    found = {(r.query_id, r.vec_id) for r in neighbours.search(vectors, queries).collect()}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.9 * len(wanted)
    assert {(r.query_id, r.vec_id) for r in neighbours.search(vectors, queries, exact=True).collect()} == wanted


def test_shards_split_only_where_they_must(spark, scratch):
    rows = [(i, "x" * (i % 50 * 10), i, "kept") for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, bits long, Text_2 string")
    hashes = {r.doc_id: format(r.path, "060b") for r in sharding.with_size(documents).select("doc_id", F.col("_bits").alias("path")).collect()}

    def split(prefix, members):
        if sum(len(rows[i][1]) for i in members) <= 5000:
            return dict.fromkeys(members, f"b{prefix}")
        return {k: v for bit in "01" for k, v in split(prefix + bit, [i for i in members if hashes[i][len(prefix)] == bit]).items()}

    got = sharding.shard(documents, 5000).collect()
    assert {r.doc_id: r.shard for r in got} == split("", list(range(600)))
    assert all(r.bits == r.doc_id and r.Text_2 == "kept" for r in got)


def test_no_documents_give_no_shards(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert sharding.document_shards(spark, scratch).count() == 0

"""Similarity operators against brute force, on made-up rows."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from surgeline.llm import decontamination, neighbours, simhash
from surgeline.llm.components import components

DOCS = "doc_id long, text string, Text_2 string"


def _texts(seed, n, size=60):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(5000)}" for _ in range(size)) for _ in range(n)]


def _groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200), (201, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = _groups({n for pair in links for n in pair}, links)
    assert got == {n: r for n, r in wanted.items() if n != 7 or r == 0}


@pytest.mark.parametrize("cell_limit", [20_000, 60])
def test_fingerprint_links_equal_brute_force(spark, cell_limit):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(60)]
    bits = {b ^ sum(1 << i for i in draw.sample(range(64), draw.randrange(6))) for b in base for _ in range(12)} | {base[0] ^ m for m in range(256)}
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    found = simhash.links(spark.createDataFrame([(b,) for b in signed], "bits long"), cell_limit=cell_limit).collect()
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert _groups(signed, [(r.a, r.b) for r in found]) == _groups(signed, near)


def test_near_duplicates_with_odd_rows(spark):
    text, other = _texts(1, 2, 400)
    rows = [(5, text, None), (3, text.upper().replace(" ", "\n\t"), "x"), (9, other, None), (7, None, None), (8, "  ", None), (None, other, None), (9, other, None)]
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(5, 3), (3, 3), (9, 9), (7, 7), (8, 7), (None, 9)}
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_overlaps_tolerate_two_other_words_in_thirteen(spark):
    items = _texts(5, 3, 30)
    words, around = items[0].split(), _texts(6, 1, 100)[0]
    rows, wanted = [(0, None, None), (1, "", None), (2, around, None), (3, around + " " + items[1].upper() + "!", None)], {(3, 1)}
    draw = random.Random(8)
    for doc in range(10, 60):
        part = words[8:21]
        for at in draw.sample(range(13), 2 if doc % 2 else 3):
            part[at] = "other"
        rows.append((doc, f"{around}, {' '.join(part)}. {around}", None))
        if doc % 2:
            wanted.add((doc, 0))
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(7, None), (8, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.overlaps(spark.createDataFrame(rows, DOCS), bench).collect()}
    assert got == wanted
    assert decontamination.overlaps(spark.createDataFrame(rows, DOCS), bench.limit(0)).count() == 0


def test_short_items_are_found_inside_long_documents(spark):
    around, items = _texts(11, 1, 40)[0], {size: [f"i{size}x{at}" for at in range(size)] for size in range(1, 13)}
    rows, wanted = [], set()
    for size, item in items.items():
        spare = size - math.ceil(size * 0.8)
        for others in range(spare + 2):
            for places in itertools.combinations(range(size), others):
                part = ["other" if at in places else word for at, word in enumerate(item)]
                rows.append((len(rows), f"{around} {' '.join(part)} {around}", None))
                if others <= spare:
                    wanted.add((len(rows) - 1, size))
    rows += [(9000, "我们昨天在北京的学校里学习了很多新的汉字。", None), (9001, "我们昨天在上海工作。", None)]
    bench = spark.createDataFrame([(size, " ".join(item)) for size, item in items.items()] + [(50, "北京的学校")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.overlaps(spark.createDataFrame(rows, DOCS), bench).collect()}
    assert got == wanted | {(9000, 50)}


def test_neighbours_reach_nine_tenths_of_exact_search(spark):
    points = np.random.default_rng(2).normal(size=(3000, 64))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(9000, None), (9001, [0.0] * 64), (9002, [float("nan")] * 64), (9003, [None] * 64), (9100, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.search(vectors, vectors.where("vec_id % 100 = 0")).toPandas()
    assert set(got.query_id) == set(range(0, 3000, 100))
    hits = 0
    for query, found in got.groupby("query_id"):
        apart = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        hits += len(set(np.argsort(apart)[:10]) & set(found.vec_id))
        assert np.allclose(found.sort_values("rank").score, np.sort(apart[found.vec_id]))
    assert hits >= 0.9 * 300


def test_vectors_far_from_the_rest_have_all_their_neighbours(spark):
    points = np.random.default_rng(3).normal(size=(300, 16))
    points[::100] *= [[1000], [50], [7]]
    vectors = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = neighbours.search(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    assert got.groupby("query_id")["rank"].apply(sorted).to_dict() == {q: list(range(1, 11)) for q in range(0, 300, 50)}
    apart = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    assert got[got.query_id == 0].sort_values("rank").vec_id.tolist() == np.argsort(apart)[1:11].tolist()


def test_fewer_neighbours_than_asked_and_ties(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i == 4)]) for i in range(5)], "vec_id long, embedding array<float>")
    got = neighbours.search(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert neighbours.search(vectors.limit(0), vectors.limit(0)).count() == 0

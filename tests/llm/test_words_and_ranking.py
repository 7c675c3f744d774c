"""BPE fragments, ranked search and spelling variants against plain computations, on made-up rows."""

import json
import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from surgeline.llm import forced_cuts, ranked_search, spelling

DOCS = "doc_id long, text string, Text_2 string"
ODD_TEXTS = [None, "", "  \n\t ", "It's THE end, isn't it? We'll see: 42 x 7 = 294!", "naïve Ünïcode ÇA İstanbul ΣΑΣ ﬁne", "é ́x àb", "汉字没有空格 😀👍🏽 ☃",
             "before<|endoftext|>after <|startoftext|>x<|ENDOFTEXT|>", "a b c　d\u0085e\x1cf\x1ff", "x\x00y​z﻿", "qzqjxqvkqz" * 3, "'s''ll'v 'T", "word " * 3000, "ab" * 20000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], forced_cuts.VOCABULARY))


def test_fragments_give_the_ids_and_texts_of_the_library(spark, library):
    draw = random.Random(4)
    mixed = ["".join(draw.choice("aAbqzjxé ßñ'’-_.1٣½̈\t漢🙂") for _ in range(draw.randrange(80))) for _ in range(400)]
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS + mixed)] + [(3, ODD_TEXTS[3], None), (None, "no id", None)]
    got = forced_cuts.decode(forced_cuts.encode(spark.createDataFrame(rows, DOCS)))
    assert got.columns == ["doc_id", "text", "Text_2", "ids", "decoded"]
    found = got.collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False)), row.text
    assert forced_cuts.encode(spark.createDataFrame([], DOCS)).count() == 0


def test_no_token_crosses_a_forced_boundary():
    content = forced_cuts.vocabulary()
    encoder = forced_cuts.FragmentEncoder(content)
    fragments = encoder.cut("strengthqzjq")
    assert len(fragments) > 1 and "".join(fragments) == "strengthqzjq"
    pairs = {a[-1] + b[0] for a, b in zip(fragments, fragments[1:])}
    assert not any(pair in token for token in json.loads(content)["model"]["vocab"] for pair in pairs)


def _terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(documents, items):
    """Every document's score for every item, worked out one by one."""
    held = [(doc_id, Counter(_terms(text)), len(_terms(text))) for doc_id, text, _ in documents if _terms(text)]
    n, total, out = len(held), sum(size for *_, size in held), set()
    for item_id, text in items:
        scores = []
        for doc_id, counts, size in held:
            damping = 100 - 90 + (90 * size * n) // total
            score = 0
            for term in set(_terms(text)):
                holding = sum(term in other for _, other, _ in held)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * holding + 1))) * ((1_000_000_000 * counts[term]) // (1000 * counts[term] + 8 * damping))
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)}
    return out


@pytest.mark.parametrize("block, first, at_once", [(8192, 64, 1_000_000), (7, 1, 5)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block, first, at_once):
    monkeypatch.setattr(ranked_search, "DOCUMENTS_AT_ONCE", block)
    monkeypatch.setattr(ranked_search, "FIRST_READ", first)
    draw = random.Random(block)
    texts = [" ".join(f"W{int(draw.paretovariate(0.6)) % 60}é" for _ in range(draw.randrange(1, 90))) for _ in range(150)]
    rows = [(i, text, "x") for i, text in enumerate(texts + texts[:40])] + [(900, None, None), (901, " .,! ", None), (902, "w1é " * 30000, None)]
    items = [(i, " ".join(f"w{draw.randrange(60)}É, w{i}é" for _ in range(i * 2))) for i in range(9)] + [(20, None), (21, "absent everywhere"), (22, texts[5])]
    got = ranked_search.search(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"), terms_at_once=at_once)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(row) for row in got.collect()} == _ranked(rows, items)


def test_ranking_of_odd_tables(spark):
    documents = spark.createDataFrame([(None, "sun moon", None), (4, "sun moon", None), (4, "sun moon", None), (5, "rain", None), (6, "wind snow", None)], DOCS)
    items = spark.createDataFrame([(1, "Sun"), (1, "MOON"), (None, "rain")], "item_id long, text string")
    got = [(row.item_id, row.rank, row.doc_id) for row in ranked_search.search(documents, items).orderBy("item_id", "rank").collect()]
    assert got == [(None, 1, 5), (1, 1, 4), (1, 2, 4), (1, 3, None)]
    assert ranked_search.search(documents.limit(0), items).count() == 0
    assert ranked_search.search(documents, items.limit(0)).count() == 0


def _near(a, b):
    """Whether two different words are one inserted, deleted or replaced letter apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_comparing_all_pairs(spark):
    draw = random.Random(6)
    words = sorted({"".join(draw.choice("aabé") for _ in range(draw.randrange(2, 7))) for _ in range(250)})
    counts = {word: int(draw.paretovariate(0.45)) % 3000 + 1 for word in words} | {"x" * 30000: 2, "x" * 29999: 25}
    counts |= {"yyyy": 2, "yyyyy": 25, "yyyyyy": 300}  # the first one's root is its form's form
    text = [(word + "-") * n if n < 2000 else None for word, n in counts.items()]
    rows = [(i, t, "x") for i, t in enumerate(text)] + [(None, "a1b2 AAB", None), (1, "", None)]
    counts = Counter({word: n for word, n in counts.items() if n < 2000})
    counts["aab"] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 3 and n >= 2}
    wanted = {}
    for word, n in counts.items():
        near = [other for other in counts if abs(len(other) - len(word)) <= 1 and other != word and _near(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        wanted[word] = (best if best and counts[best] >= 10 * n else None, n, len(near))
    got = {row.word: row for row in spelling.variants(spark.createDataFrame(rows, DOCS), min_letters=3).collect()}
    assert {word: (row.form, row.n, row.n_near) for word, row in got.items()} == wanted
    for word, row in got.items():
        root = word
        while wanted[root][0]:
            root = wanted[root][0]
        assert (row.root, row.form_n) == (root, counts.get(row.form)), word
    assert any(row.root not in (row.word, row.form) for row in got.values())


def test_variants_of_no_words(spark):
    assert spelling.variants(spark.createDataFrame([(1, "short ones", None)], DOCS)).count() == 0
    assert spelling.variants(spark.createDataFrame([], DOCS)).count() == 0

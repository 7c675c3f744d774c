"""Text operators: round trips, plain re-computation and held-out accuracy, on made-up rows."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from surgeline.llm import chat_tree, licences, packing, sharding, token_index, toxicity, wrappers
from surgeline.llm.tokens import TextEncoder, vocabulary

DOCS = "doc_id long, text string, extra int"
ODD = ["", None, "  a   b \n c\n\n d  ", "x <|endoftext|> y", "it's  's 'S　x \x1c y", " lead", "trail ", "é à ñ 中文 🙂", "word " * 9000, "same text", "same text"]


def _ids(text, end):
    tokenizer = Tokenizer.from_str(vocabulary())
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_a_word_is_learnt_once_whatever_sign_follows():
    tokens = TextEncoder(vocabulary())
    words = [a + b + c for a in "abcdefgh" for b in "aeiou" for c in "lmnrst"]
    tokens.encode([" ".join(word + sign for word in words) for sign in (",", ".", ";", ":", "?", "!", ".\nSo")])
    assert len(tokens.known) < 1.2 * len(words)


def test_texts_cut_at_boundaries_keep_their_ids():
    draw, tokens = random.Random(8), TextEncoder(vocabulary())
    # Made up for the test: signs, white space and letters at which a cut could go wrong.
    signs = [*"aabBtsdm''  \n\n\t\r\v\x1c\x00\x85\xa0.,-_<|>07é×ßÿ²ªµ中。\u3000\u2003\u1680\u0301İ🙂", "<|endoftext|>", "'ll", "\r\n", " the", "x" * 70]
    for n in (1, 3, 2000):
        texts = ["".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(n)]
        wanted = [e.ids for e in tokens.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokens.encode(texts)] == wanted
    assert tokens.encode([]) == [] and tokens.encode(["", ""]) == [b"", b""]


def test_token_shards_return_every_document(spark, scratch):
    rows = [(i * 7 - 20, text, 1) for i, text in enumerate(ODD)]
    token_index.write(spark.createDataFrame(rows, DOCS), f"{scratch}/ids", shard_ids=500)
    got, start = {r.doc_id: r for r in token_index.read(spark, f"{scratch}/ids").collect()}, 0
    for doc, text, _ in sorted(rows):
        ids = _ids(text, 2)
        assert (got[doc].start, got[doc].n_tokens, got[doc].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_perfect_hash_finds_each_key_and_no_other():
    keys = [3 * i - 700 for i in range(3000)]
    moves, slots = token_index.perfect_hash(keys)
    marks = [token_index._mark(keys[s]) for s in slots]
    assert sorted(slots) == list(range(len(keys)))
    assert all(token_index.find(key, moves, slots, marks) == i for i, key in enumerate(keys))
    assert all(token_index.find(key + 1, moves, slots, marks) is None for key in keys)


def test_perfect_hash_tries_many_seeds_at_a_time(monkeypatch):
    mixed, mix = [], token_index._mix
    monkeypatch.setattr(token_index, "_mix", lambda key, seed: mixed.append(key) or mix(key, seed))
    token_index.perfect_hash(list(range(-500, 500)))
    assert len(mixed) <= 2000  # one by one, the last buckets take over a hundred for each key


def test_seeds_tried_together_mix_keys_alike():
    keys, seeds = [-2**63, -1, 0, 7, 2**63 - 1], [0, 1, 5000]
    together = token_index._mix_all(np.array(keys, np.int64).view(np.uint64), np.array(seeds, np.uint64))
    assert together.tolist() == [[token_index._mix(key, seed) for seed in seeds] for key in keys]


def test_packed_pieces_hold_every_token_once(spark):
    draw = random.Random(4)
    rows = [(i, text, 1) for i, text in enumerate(ODD)] + [(100 + i, "some words " * draw.randrange(900), 1) for i in range(150)]
    packed = packing.pack(spark.createDataFrame(rows, DOCS), keep_ids=True).toPandas()
    for doc, text, _ in rows:
        pieces = packed[packed.doc_id == doc].sort_values("start")
        assert b"".join(bytes(x) for x in pieces.ids) == _ids(text, 1).tobytes()
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all()
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces.length.sum() <= 2048 and (pieces.offset == pieces.length.cumsum() - pieces.length).all()
    assert packed.length.sum() > 0.9 * 2048 * packed.sequence_id.nunique()
    assert packing.pack(spark.createDataFrame([], DOCS)).count() == 0


def test_sequences_are_padded(spark):
    packed = packing.pack(spark.createDataFrame([(1, "one two", 1), (2, "three", 1)], DOCS), keep_ids=True)
    row, = packing.sequences(packed, padding=9).collect()
    ids = np.frombuffer(row.ids, "<u4").tolist()
    assert len(ids) == 2048 and ids[-1] == 9 and ids.count(1) == 2


def test_no_shard_exceeds_its_limit(spark):
    rows = [(i, "x" * (i % 90), 1) for i in range(3000)] + [(5, "y" * 80, 1)] * 400 + [(None, "z", 1), (7000, None, 1)]
    got = sharding.shard(spark.createDataFrame(rows, DOCS), 4000).toPandas()
    assert len(got) == len(rows) and got.groupby("shard").n_bytes.sum().max() <= 4000
    assert sharding.shard(spark.createDataFrame([], DOCS)).count() == 0


def test_licence_phrases_at_every_place(spark):
    rows = [(1, "All rights reserved. ALL-RIGHTS\nreserved!", 1), (2, "GNU General Public License; cc by, ccby", 1), (3, None, 1), (4, "allé rights reserved", 1), (5, "Released under the MIT License.", 1)]
    got = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1].places == {"reserved": [0, 3]}
    assert got[2].places == {"gpl": [1], "cc-by": [4]}
    assert got[3].n_words == 0 and got[3].places == {} and got[4].places == {}
    assert got[5].places == {"mit": [3]} and got[5].score == pytest.approx(1)


def test_conversations_read_back_from_the_tree(spark):
    control = "<|im_end|>\n<|im_start|>assistant\n\\n \\<|"  # made up to look like the template's own marks
    turns = [(c, t, role, text) for c in range(6) for t, (role, text) in enumerate(
        [("system", "shared"), ("user", f"q{c // 2}"), ("assistant", control * (c % 3)), ("assistant", f"a{c}")])] + [(9, 0, None, None)]
    segments, conversations = chat_tree.build(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert segments.count() == 1 + 3 + 6 + 6 + 1
    for row in chat_tree.read_back(segments, conversations).collect():
        said = [(role or "", text or "") for c, _, role, text in turns if c == row.conv_id]
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        trained = "".join(t for r, t in said if r == "assistant")
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(said), len(trained), hashlib.sha256(trained.encode()).hexdigest())
    for row in segments.collect():
        assert sum(a["to"] - a["from"] for a in row.ancestors) == row.position


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>menu</a></nav><article><h1>Head &amp;  more</h1><p>One <b>two</b><br>three"
            "<script>var t='</p>'</script><p>Four &lt;5<div class='comments'><p>me too</div></article><aside>side</aside><footer>&copy;</footer></body></html>")
    plain = "<div id=top>Site name</div><div class=body><p>Story {}</p></div>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, "")] + [(10 + i, f"http://b.example/{i}", plain.format(i)) for i in range(8)]
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Head & more\n\nOne two three\n\nFour <5", 2: "", 3: ""} | {10 + i: f"Story {i}" for i in range(8)}


def test_main_text_of_a_host_with_two_layouts(spark):
    article = "<body><div id=top>Site name</div><article><h1>Title {0}</h1><p>Report {0}</p><div class=more>Read on</div></article></body>"
    plain = "<body><div id=top>Site name</div><div class=body><p>Story {0}</p></div></body>"
    rows = [(i, url and f"{url}/{i}", (article if i % 2 else plain).format(i)) for i, url in enumerate(["http://a.example"] * 12 + [None] * 12)]
    got = {r.page_id: r.text for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nReport {i}\n\nRead on" if i % 2 else f"Story {i}" for i in range(24)}


def test_constant_text_goes_only_from_elements_of_its_own(spark):
    # No tag or name tells what is main text.
    plain = "<body><div><h1>Site name</h1><ul><li>Home</li><li>News</li></ul></div><div><h2>Weather report</h2><p>{0} degrees</p>{1}</div><div><p>Imprint</p></div></body>"
    marked = "<article><h1>Weather report</h1><p>{0} degrees</p><div>Stay dry</div></article>"
    rows = [(i, f"http://{'ab'[i % 2]}.example/{i}", (marked if i % 2 else plain).format(i, "<p>Rain</p>" * (i % 3))) for i in range(24)]
    got = {r.page_id: r.text.split("\n\n") for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: ["Weather report", f"{i} degrees"] + (["Stay dry"] if i % 2 else ["Rain"] * (i % 3)) for i in range(24)}


def test_long_deep_repeated_and_missing_pages(spark):
    deep, long = "<div>" * 3000 + "low", "<h2>t</h2><p>x</p>" * 5000
    rows = [(1, "http://a.example", deep), (2, "http://a.example", long), (2, "http://a.example", long), (None, None, "<p>x"), (3, "http://a.example", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in wrappers.extract(pages).collect()}
    assert got == {1: "low", 2: "\n\n".join(["t", "x"] * 5000), None: "x", 3: ""}
    assert wrappers.extract(pages).count() == 5 and wrappers.extract(pages.limit(0)).count() == 0


def test_a_wrapper_is_a_nested_expression():
    pages = ["<div><b>Site</b></div><ul><li>a</li></ul><p>x</p>", "<div><b>Site</b></div><ul><li>b</li><li>c</li></ul>", "<div><b>Site</b></div><ul><li>d</li></ul><p>y</p>"]
    wrapper = []
    for page in pages:
        wrapper = wrappers.align(wrapper, wrappers.page_parts(list(wrappers.blocks(page))))
    assert wrappers.expression(wrapper, 3) == "<div>Site</div><ul>(<li>#</li>)+</ul>(<p>#</p>)?"


@pytest.mark.parametrize("page, wanted", [
    ("<article><p>One <span class=share>Share <span>it</span></span> two <b>three</b></p><p>Four</p></article>", "One two three\n\nFour"),
    ("<article><a class='share'>Share</a><p>One</p><a class=share><div>Share</div>now</a><p>Two</p></article>", "One\n\nTwo"),
    ("<article><pre>x = 1 <span class=comment># one</span></pre></article>", "x = 1 # one"),
    ("<body class='has-sidebar'><p>One</p><div class=sidebar>Side</div></body>", "One"),
    ("<html class=ads><body class=sidebar><article><p>One</p></article></body></html>", "One"),
    ("<a>Skip</a><div class='right-sidebar'><article><p>A longer story</p><div class=ad>Buy</div></article><div class=comments><article class=comment>Me too</article></div></div>", "A longer story"),
    ("<div class=body>A longer story</div><div class=related><article>Other</article></div>", "A longer story"),
    ("<div class='page-with-sidebar'><p>One</p><div class=sidebar>Side</div></div>", "One"),
])
def test_names_set_aside_only_what_they_name(page, wanted):
    assert wrappers.main_text(page, wrappers.page_wrapper(page)) == wanted


def test_toxicity_on_held_out_english_documents(spark, data_root):
    """Other languages have some dozens of toxic examples at this size, too few to learn their words from."""
    labels, documents = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("labels", "documents"))
    got = toxicity.document_scores(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    rows = got.join(documents.where("lang = 'en'").select("doc_id"), "doc_id").select("predicted", "toxic", "score").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.xfail(reason="most toxic German and French documents are missed", raises=AssertionError, strict=True)
def test_toxicity_on_all_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = toxicity.document_scores(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.97 * len(rows)


def test_toxicity_without_labels_or_documents(spark):
    docs, labels = spark.createDataFrame([(1, None, 1), (2, "a", 1)], DOCS), spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert [r.predicted for r in toxicity.score(docs, model).collect()] == [0, 0]
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0

"""The corpus pipeline over made-up documents with missing and repeated ids and clashing column names."""

import random

import corpus_pipeline
from surgeline.llm import packing

COLUMNS = "doc_id long, text string, kept string, held string, score double, predicted int, row_key int"


def _write(spark, folder, documents):
    draw = random.Random(1)
    item = " ".join(f"q{draw.randrange(900)}" for _ in range(20))
    tables = {"documents": (documents(item), COLUMNS), "benchmark": ([(1, item)], "item_id long, text string"),
              "labels": ([], "doc_id long, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_stages_keep_clean_documents_whatever_their_ids(spark):
    from surgeline.config import work_area
    folder, draw = work_area(spark, "pipeline-test"), random.Random(2)
    texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(80)) for _ in range(9)]
    more = ("a", "b", 0.25, 1, 7)

    def documents(item):
        clean = [(None, t, *more) for t in texts[:5]] + [(7, t, *more) for t in texts[5:7]] + [(8, texts[7], *more)]
        return clean + [(9, texts[7], *more), (8, texts[7], *more), (None, f"{texts[8]} {item} {texts[8]}", *more), (10, None, *more)]

    _write(spark, folder, documents)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    rows = docs.collect()
    assert sorted(r.text or "" for r in rows) == sorted([*texts[:8], ""])
    assert {tuple(r)[2:] for r in rows} == {more}
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id", "start").count() == 9
    sequences = packing.sequences(packed).collect()
    assert len(sequences) == packed.select("sequence_id").distinct().count() and {len(r.ids) for r in sequences} == {2048 * 4}


def test_no_documents(spark):
    from surgeline.config import work_area
    folder = work_area(spark, "pipeline-test")
    _write(spark, folder, lambda item: [])
    assert corpus_pipeline.run(spark, folder).count() == 0

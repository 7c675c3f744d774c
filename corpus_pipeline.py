"""From raw documents to packed training sequences.

Four stages, each over all that the one before it kept: documents that read as
toxic go, one document of each near-duplicate group stays, documents that hold
benchmark passages go, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.config import work_area
from surgeline.llm import decontamination, packing, simhash, toxicity
from surgeline.llm.frames import table


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells its rows apart, and that column's name.

    It is a hash of the whole row, for ids can be missing or repeated.  Only rows
    that are equal in every column share it.
    """
    name = "row_key"
    while name in {column.lower() for column in docs.columns}:
        name += "_"
    return docs.withColumn(name, F.xxhash64(*(F.col(f"`{column}`") for column in docs.columns))), name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below one half by models fitted on them and the folder's labels."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    # Other columns get names that no score replaces.
    names = [column if column == "text" else f"column_{at}" for at, column in enumerate(docs.columns)]
    return toxicity.score(docs.toDF(*names), model).where("predicted = 0").select(*names).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, whatever their ids."""
    rows, key = keyed(docs)
    groups = simhash.near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    return rows.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark items."""
    rows, key = keyed(docs)
    found = decontamination.overlaps(rows.select(F.col(key).alias("doc_id"), "text"), table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias(key)).distinct()
    return rows.join(found, key, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents with their token ids, and their places in sequences of 2048 tokens."""
    return packing.pack(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again as the next one's input."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_area(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

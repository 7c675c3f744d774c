"""Repairs leave nothing to do for a second run."""

import pyarrow.dataset as ds

from surgeline.plans import upkeep
from surgeline.sources.tables import read_table


def test_resent_surges_count_as_delivered(spark, tables, scratch):
    sent = upkeep.resent_surges(spark, tables, f"{scratch}/feeds").count()
    assert sent > 0
    assert spark.read.parquet(f"{scratch}/feeds").count() == sent
    assert upkeep.resent_surges(spark, tables, f"{scratch}/feeds").count() == 0


def test_no_file_of_the_archive_holds_an_erased_id(spark, tables, monkeypatch, scratch):
    monkeypatch.setattr(upkeep, "work_area", lambda spark, name: f"{scratch}/{name}")
    kept = upkeep.archive_without_departed_users(spark, tables)
    registered = {row.user_id for row in read_table(spark, tables, "registered_users").collect()}
    folder = f"{scratch}/event-archive".removeprefix("file:")
    in_files = set(ds.dataset(folder, format="parquet", partitioning="hive").to_table(columns=["user_id"]).column(0).to_pylist())
    assert in_files - {None} <= registered and None in in_files
    assert upkeep.erase_unregistered(spark.read.parquet(f"{scratch}/event-archive"), read_table(spark, tables, "registered_users")).count() == 0
    assert kept.count() > 0

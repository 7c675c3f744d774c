from surgeline.plans.topic import archived_records


def test_repeated_archiving_adds_nothing(spark, odd_tables, scratch):
    first = archived_records(spark, odd_tables, scratch).count()
    total = spark.read.parquet(scratch).count()
    assert archived_records(spark, odd_tables, scratch).count() == first
    assert spark.read.parquet(scratch).count() == total
    topic = spark.read.parquet(f"{odd_tables}/event_topic.parquet")
    assert total == topic.select("topic_partition", "record_offset").distinct().count()

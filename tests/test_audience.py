import pytest
from pyspark.sql import functions as F

from surgeline.plans.topic import window_audience
from surgeline.sources.tables import read_table, timed_topic


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_every_audience_is_within_five_percent(spark, data_root, size):
    folder = f"{data_root}/{size}"
    timed = timed_topic(read_table(spark, folder, "event_topic")).where("event_time is not null")
    exact = timed.groupBy(F.window("event_time", "2 seconds").start.alias("window_start"), "emoji_type").agg(F.count_distinct("user_id").alias("exact"))
    both = window_audience(spark, folder).join(exact, ["window_start", "emoji_type"])
    assert both.where("abs(users - exact) > 0.05 * exact").count() == 0

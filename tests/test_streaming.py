"""Streaming jobs: final state equals the batch answer, and a restart adds nothing."""

from __future__ import annotations

import pytest

from tessera.streaming import feed
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_daily_counts(spark, scratch, folder):
    d = data_dir(folder)
    out = feed.feed_daily_counts(spark, d, output_path=scratch + "/counts")
    assert_same(out, duck(d), feed.FEED_DAILY_COUNTS_SQL)
    total = spark.read.parquet(d + "/city_feed.parquet").count()
    assert out.groupBy().sum("messages").first()[0] == total


def test_feed_daily_counts_restart_adds_nothing(spark, scratch):
    d = data_dir("sf0.01")
    first = spark_rows(feed.feed_daily_counts(spark, d, output_path=scratch + "/c"))
    again = spark_rows(feed.feed_daily_counts(spark, d, output_path=scratch + "/c"))
    assert first == again


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sensor_daily_readings(spark, scratch, folder):
    d = data_dir(folder)
    out = feed.sensor_daily_readings(spark, d, output_path=scratch + "/s")
    assert_same(out, duck(d), feed.SENSOR_DAILY_READINGS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_events(spark, scratch, folder):
    d = data_dir(folder)
    out = feed.route_events(spark, d, output_path=scratch + "/r")
    assert_same(out, duck(d), feed.ROUTE_EVENTS_SQL)
    again = feed.route_events(spark, d, output_path=scratch + "/r")
    assert spark_rows(out) == spark_rows(again)
    weather_csv = spark.read.option("header", "true").csv(scratch + "/r/weather/csv")
    assert "location_lat" in weather_csv.columns


def _feed_folder(spark, scratch, halves):
    """A city_feed table folder that grows by one part file per half; yields after each."""
    feed_rows = spark.read.parquet(data_dir("sf0.01") + "/city_feed.parquet")
    middle = feed_rows.selectExpr("percentile(seq, 0.5)").first()[0]
    for half in halves:
        part = feed_rows.where(f"seq <= {middle}" if half == "older" else f"seq > {middle}")
        part.coalesce(2).write.mode("append").parquet(scratch + "/tables/city_feed.parquet")
        yield scratch + "/tables"


JOBS = {"feed_daily_counts": (feed.feed_daily_counts, feed.FEED_DAILY_COUNTS_SQL),
        "sensor_daily_readings": (feed.sensor_daily_readings, feed.SENSOR_DAILY_READINGS_SQL)}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("halves", [["older", "newer"], ["newer", "older"]])
def test_late_files_and_restarts_lose_nothing(spark, scratch, job, halves):
    run, sql = JOBS[job]
    for tables in _feed_folder(spark, scratch, halves):
        out = run(spark, tables, output_path=scratch + "/out", max_files_per_trigger=1)
    assert_same(out, duck(data_dir("sf0.01")), sql)


def test_table_folder_is_routed_whole(spark, scratch):
    for tables in _feed_folder(spark, scratch, ["older", "newer"]):
        pass
    assert_same(feed.route_events(spark, tables), duck(data_dir("sf0.01")), feed.ROUTE_EVENTS_SQL)


def test_similar_file_name_is_not_read(spark, scratch):
    import shutil

    source = data_dir("sf0.001") + "/city_feed.parquet"
    for name in ("city_feed", "city_feed_old"):
        shutil.copy(source, f"{scratch}/{name}.parquet")
    out = feed.feed_daily_counts(spark, scratch)
    assert out.groupBy().sum("messages").first()[0] == spark.read.parquet(source).count()


def test_last_status_prefers_the_greatest_seq(spark, scratch):
    """Made-up messages: the status that was delivered again is the latest of the second."""
    message = '{"sensorId":"s1","sensorType":"noise","timestamp":"2024-03-01T10:00:00","status":"%s"}'
    rows = [(1, "iot", message % "A"), (2, "iot", message % "B"), (3, "iot", message % "A")]
    (spark.createDataFrame(rows, "seq bigint, event_type string, payload string")
     .selectExpr("*", "timestamp'2024-03-01 10:00:01' as received_at").write.parquet(scratch + "/city_feed.parquet"))
    row = feed.sensor_daily_readings(spark, scratch).first()
    assert (row["readings"], row["last_status"]) == (2, "A")


def test_unreadable_times_are_set_aside(spark, scratch):
    """Made-up messages: two of them have a time that can't be read, also after a restart."""
    message = '{"sensorId":"s1","sensorType":"noise","timestamp":"%s","status":"%s"}'

    def deliver(first, *times):
        rows = [(first + i, "iot", message % (time, first + i)) for i, time in enumerate(times)]
        (spark.createDataFrame(rows, "seq bigint, event_type string, payload string").coalesce(1)
         .selectExpr("*", "timestamp'2024-03-01 10:00:01' as received_at").write.mode("append").parquet(scratch + "/city_feed.parquet"))
        return feed.sensor_daily_readings(spark, scratch, output_path=scratch + "/out").first()

    assert deliver(1, "2024-03-01T10:00:00", "unknown", "2024-03-01T11:00:00")["readings"] == 2
    assert deliver(4, "2024-03-01T12:00:00", "2024-03-01Tnoon")["readings"] == 3
    assert sorted(r["seq"] for r in feed.unreadable_readings(spark, scratch + "/out").collect()) == [2, 5]

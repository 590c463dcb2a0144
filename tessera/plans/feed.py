"""Batch jobs over the city's mixed event feed: typed parsing and flattening.

Every message is ``(seq, event_type, payload, received_at)``; the payload is compact
JSON whose fields depend on the event type. The route of a message is its event type
trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.dates import utc_date
from tessera.operators.aggregates import running_count
from tessera.operators.columns import flatten_structs
from tessera.operators.documents import flatten_json_paths, is_json_object
from tessera.sources.files import read_table

ROUTES = ["iot", "emergency", "feedback", "weather", "traffic"]

_COMMON = "timestamp string, location struct<lat:double,lon:double>"

# Payload fields per event type, as the feed documents them.
PAYLOAD_DDL = {
    "iot": _COMMON + ", sensorId string, sensorType string, batteryLevel double, status string, "
           "vehicleCount bigint, avgSpeed double, occupancy double, aqi bigint, pm25 double, pm10 double, "
           "ozone double, no2 double, co double, temperature double, humidity double, "
           "decibelLevel double, frequency double, duration double, eventType string, "
           "totalSpots bigint, occupiedSpots bigint, availableSpots bigint, occupancyRate double, "
           "averageStayDuration double",
    "emergency": _COMMON + ", incidentId string, type string, priority string, address string, "
                 "neighborhood string, reportedBy string, status string, description string, "
                 "responseTime double, unitsDispatched bigint, severity bigint",
    "feedback": _COMMON + ", feedbackId string, category string, sentiment string, text string, "
                "neighborhood string, userId string, channel string, status string, priority string, "
                "rating bigint, tags array<string>",
    "weather": _COMMON + ", temperature double, humidity double, pressure double, windSpeed double, "
               "windDirection bigint, precipitation double, visibility double, uvIndex bigint, "
               "condition string, airPressure double",
    "traffic": _COMMON + ", roadSegmentId string, congestionLevel double, averageSpeed double, "
               "vehicleCount bigint, accidents bigint, constructionZones bigint, roadCondition string, "
               "estimatedTravelTime double, weatherImpact double",
}


def payload_schema(route: str) -> StructType:
    return StructType.fromDDL(PAYLOAD_DDL[route])


def route_of(event_type: Column) -> Column:
    """Event type trimmed of spaces and lower-cased."""
    return F.lower(F.trim(event_type))


def typed_messages(feed: DataFrame, route: str, *more: str) -> DataFrame:
    """Messages of one route whose payload is a JSON object, parsed as ``doc``, with ``more`` feed columns."""
    return (feed.filter((route_of(F.col("event_type")) == route) & is_json_object(F.col("payload")))
            .select("seq", "received_at", *more, F.from_json("payload", payload_schema(route)).alias("doc")))


def flatten_weather_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather messages parsed and flattened to ``seq`` plus underscore-joined payload fields."""
    weather = typed_messages(read_table(spark, data_dir, "city_feed"), "weather")
    return flatten_structs(weather.select("seq", "doc.*"))


FLATTEN_WEATHER_PAYLOAD_SQL = """
SELECT seq, payload->>'timestamp' AS timestamp,
  TRY_CAST(payload->>'$.location.lat' AS DOUBLE) AS location_lat,
  TRY_CAST(payload->>'$.location.lon' AS DOUBLE) AS location_lon,
  TRY_CAST(payload->>'temperature' AS DOUBLE) AS temperature,
  TRY_CAST(payload->>'humidity' AS DOUBLE) AS humidity,
  TRY_CAST(payload->>'pressure' AS DOUBLE) AS pressure,
  TRY_CAST(payload->>'windSpeed' AS DOUBLE) AS windSpeed,
  TRY_CAST(payload->>'windDirection' AS BIGINT) AS windDirection,
  TRY_CAST(payload->>'precipitation' AS DOUBLE) AS precipitation,
  TRY_CAST(payload->>'visibility' AS DOUBLE) AS visibility,
  TRY_CAST(payload->>'uvIndex' AS BIGINT) AS uvIndex,
  payload->>'condition' AS condition,
  TRY_CAST(payload->>'airPressure' AS DOUBLE) AS airPressure
FROM city_feed
WHERE lower(trim(event_type, ' ')) = 'weather' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
"""


def flatten_feedback_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback messages of any shape flattened to (seq, path, value) leaf rows."""
    feed = read_table(spark, data_dir, "city_feed")
    feedback = feed.filter((route_of(F.col("event_type")) == "feedback") & is_json_object(F.col("payload")))
    return flatten_json_paths(feedback, ["seq"], "payload")


def sensor_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's outages: unbroken runs of readings whose status is not ``active``, by event time.

    Redelivered payloads count once. The readings since a sensor's latest active one share a number, by which they
    are grouped. Readings and outages are counted day by day, so no task orders all readings of a sensor.
    """
    feed = read_table(spark, data_dir, "city_feed")
    readings = (typed_messages(feed, "iot", "payload").groupBy("payload").agg(
        F.min("seq").alias("seq"), F.any_value("doc").alias("doc"))
        .select("seq", F.col("doc.sensorId").alias("sensor_id"), F.col("doc.status").alias("status"),
                F.try_to_timestamp(F.concat("doc.timestamp", F.lit("Z"))).alias("at"))
        .dropna().withColumn("up", F.col("status") == "active").withColumn("day", utc_date("at")))
    down = ~F.col("up")
    runs = running_count(readings, "run", F.col("up"), ["sensor_id"], "day", ["at", "seq"])
    # An active reading ends the run before it.
    belongs = F.when(F.col("up"), F.col("run") - 1).otherwise(F.col("run"))
    outages = runs.withColumn("run", belongs).groupBy("sensor_id", "run").agg(
        F.min(F.when(down, F.col("at"))).alias("down_from"), F.min(F.when(F.col("up"), F.col("at"))).alias("up_again"),
        F.count_if(down).alias("readings"), F.sort_array(F.collect_set(F.when(down, F.col("status")))).alias("statuses"))
    outages = outages.filter("readings > 0").withColumn("day", utc_date("down_from"))
    numbered = running_count(outages, "outage", F.lit(True), ["sensor_id"], "day", ["run"])
    return numbered.select("sensor_id", F.col("outage").cast("int").alias("outage"), "down_from", "up_again",
                           "readings", "statuses")


SENSOR_DOWNTIME_SQL = """
WITH i AS (
  SELECT payload, min(seq) AS seq FROM city_feed
  WHERE lower(trim(event_type, ' ')) = 'iot' AND json_valid(payload) AND json_type(payload) = 'OBJECT' GROUP BY 1),
r AS (SELECT seq, payload->>'sensorId' AS sensor_id, payload->>'status' AS status,
             timezone('UTC', TRY_CAST(payload->>'timestamp' AS TIMESTAMP)) AS t FROM i),
u AS (SELECT *, count(*) FILTER (WHERE status = 'active') OVER (PARTITION BY sensor_id ORDER BY t, seq) AS run
      FROM r WHERE sensor_id IS NOT NULL AND status IS NOT NULL AND t IS NOT NULL),
d AS (SELECT sensor_id, run, min(t) AS down_from, count(*) AS readings, list_sort(list(DISTINCT status)) AS statuses
      FROM u WHERE status <> 'active' GROUP BY 1, 2)
SELECT sensor_id, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY run) AS INTEGER) AS outage, down_from,
       (SELECT min(t) FROM u WHERE u.sensor_id = d.sensor_id AND u.run = d.run + 1 AND status = 'active') AS up_again,
       readings, statuses
FROM d
"""

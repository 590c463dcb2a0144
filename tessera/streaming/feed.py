"""Structured Streaming jobs over the city feed.

The feed is read with ``readStream`` and processed in micro-batches. Every job writes
through ``foreachBatch`` into folders named by batch id, replacing that folder on a
replay, and keeps its offsets in a checkpoint: after a crash the last
batch is recomputed into the same folder, so a restart neither loses nor double-counts
messages. The returned DataFrames are batch reads of what the stream landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.common import scratch_path
from tessera.functions.dates import utc_date
from tessera.operators.columns import flatten_structs
from tessera.operators.documents import json_kind
from tessera.plans.feed import ROUTES, payload_schema, route_of


def feed_stream(spark: SparkSession, data_dir: str, table: str = "city_feed",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table under ``data_dir`` as a streaming source, be it one file or a folder of them.

    A folder is watched itself, so files that arrive later are picked up. A single file can't
    be a streaming source; its parent folder is watched for exactly that file name. The schema is
    taken once from what is there.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    there = spark.read.parquet(path)
    reader = spark.readStream.schema(there.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = there.inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{table}.parquet"):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)
    return reader.parquet(path)


def _batch_writer(path: str, fmt: str = "parquet", transform=None):
    """foreachBatch sink writing each micro-batch to ``<path>/batch_id=<id>`` (replay-safe)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def _run(stream: DataFrame, sink, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema + ", batch_id bigint").parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema + ", batch_id bigint")
        raise


# ---------------------------------------------------------------- daily counts

def feed_daily_counts(spark: SparkSession, data_dir: str, checkpoint_path: str | None = None,
                      output_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages and distinct payload texts per UTC day of arrival and route.

    Each micro-batch lands its messages counted per day, route and payload digest. The digests
    are counted on reading, so neither the order in which files arrive nor a restart matters, and the
    stream keeps no state.
    """
    root = output_path or scratch_path(spark, "feed-daily-counts")
    keys = ["day", "route", "digest"]
    src = feed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger).select(
        utc_date(F.col("received_at")).alias("day"), route_of(F.col("event_type")).alias("route"),
        F.sha2("payload", 256).alias("digest"))
    _run(src, _batch_writer(f"{root}/counts", transform=lambda batch: batch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"))), checkpoint_path or f"{root}/_checkpoints")
    landed = _read_batches(spark, f"{root}/counts", "day date, route string, digest string, messages bigint")
    return landed.groupBy("day", "route").agg(
        F.sum("messages").alias("messages"), F.count_distinct("digest").alias("distinct_payloads"))


FEED_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, lower(trim(event_type, ' ')) AS route,
       count(*) AS messages, count(DISTINCT payload) AS distinct_payloads
FROM city_feed GROUP BY ALL
"""


# ---------------------------------------------------------------- sensor readings

def sensor_daily_readings(spark: SparkSession, data_dir: str, checkpoint_path: str | None = None,
                          output_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily summary per sensor by event time; redelivered payloads count once.

    Each micro-batch lands the IoT messages that name a sensor, one row per distinct payload with the
    greatest ``seq`` it came with. Payloads repeated across batches meet on reading, so messages
    count in their own day however late they arrive, and the stream keeps no state. A message whose time can't be
    read is set aside (see ``unreadable_readings``) and doesn't stop the others.
    """
    root = output_path or scratch_path(spark, "sensor-daily-readings")
    iot = (feed_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
           .filter(route_of(F.col("event_type")) == "iot").withColumn("doc", F.from_json("payload", payload_schema("iot")))
           .filter("doc.sensorId is not null")
           .withColumns({"day": F.substring("doc.timestamp", 1, 10).try_cast("date"),
                         "event_time": F.col("doc.timestamp").try_cast("timestamp_ntz")}))
    unreadable = F.col("doc.timestamp").isNotNull() & (F.col("day").isNull() | F.col("event_time").isNull())
    rows = iot.select(F.sha2("payload", 256).alias("digest"), "seq", F.struct(
        F.col("doc.sensorId").alias("sensor_id"), F.col("doc.sensorType").alias("sensor_type"), "day", "event_time",
        F.col("doc.batteryLevel").try_cast("double").alias("battery"), F.col("doc.status").alias("status"),
        F.when(unreadable, F.col("payload")).alias("unreadable")).alias("reading"))
    _run(rows, _batch_writer(f"{root}/readings", transform=_distinct_readings), checkpoint_path or f"{root}/_checkpoints")
    return _landed_readings(spark, root).where("unreadable is null").groupBy("sensor_id", "sensor_type", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("battery").alias("avg_battery"),
        F.max(F.struct("event_time", "seq", "status"))["status"].alias("last_status"))


def _distinct_readings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("seq").alias("seq"), F.any_value("reading").alias("reading"))


def _landed_readings(spark: SparkSession, output_path: str) -> DataFrame:
    landed = _read_batches(spark, f"{output_path}/readings", "digest string, seq bigint, reading struct<sensor_id: string, "
                           "sensor_type: string, day: date, event_time: timestamp_ntz, battery: double, status: string, "
                           "unreadable: string>")
    return _distinct_readings(landed).select("seq", "reading.*")


def unreadable_readings(spark: SparkSession, output_path: str) -> DataFrame:
    """seq and payload of the distinct sensor messages under ``output_path`` whose time can't be read."""
    return _landed_readings(spark, output_path).where("unreadable is not null").select(
        "seq", F.col("unreadable").alias("payload"))


# ---------------------------------------------------------------- landing by type

QUARANTINE = "quarantine"
UNKNOWN = "unknown"
ALL_ROUTES = ROUTES + [UNKNOWN, QUARANTINE]


def _land_batch(dest: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        kind = json_kind(F.col("payload"))
        tagged = batch.select(
            "seq", "received_at", "payload",
            F.when(kind == "object", F.when(route_of(F.col("event_type")).isin(ROUTES),
                                            route_of(F.col("event_type"))).otherwise(F.lit(UNKNOWN)))
            .otherwise(F.lit(QUARANTINE)).alias("route"),
            F.when(F.col("payload").isNull(), F.lit("null payload"))
            .when(kind.isNull(), F.lit("malformed JSON"))
            .when(kind != "object", F.lit("not a JSON object")).alias("reason")).persist()
        try:
            part = f"batch_id={batch_id}"
            (tagged.filter(F.col("route") == QUARANTINE).select("seq", "received_at", "payload", "reason")
             .write.mode("overwrite").json(f"{dest}/{QUARANTINE}/json/{part}"))
            (tagged.filter(F.col("route") == UNKNOWN).select("seq", "received_at", "payload")
             .write.mode("overwrite").json(f"{dest}/{UNKNOWN}/json/{part}"))
            for route in ROUTES:
                typed = tagged.filter(F.col("route") == route).select(
                    "seq", "received_at", F.from_json("payload", payload_schema(route)).alias("payload"))
                typed.write.mode("overwrite").option("ignoreNullFields", "false").json(
                    f"{dest}/{route}/json/{part}")
                flat = flatten_structs(typed.select("seq", "received_at", "payload.*"))
                flat = flat.withColumns({f.name: F.to_json(F.col(f.name)) for f in flat.schema.fields
                                         if f.dataType.typeName() in ("array", "map")})
                flat.write.mode("overwrite").option("header", "true").csv(f"{dest}/{route}/csv/{part}")
        finally:
            tagged.unpersist()
    return land


def route_events(spark: SparkSession, data_dir: str, checkpoint_path: str | None = None,
                 output_path: str | None = None) -> DataFrame:
    """Land the feed as one dataset per event type (nested JSON and flattened CSV).

    Null or non-object payloads go to a quarantine with their seq and reason; unknown
    event types go to ``unknown``. Returns rows landed per route (all seven routes,
    zero included), read from the landed JSON.
    """
    dest = output_path or scratch_path(spark, "route-events")
    ckpt = checkpoint_path or f"{dest}/_checkpoint"
    _run(feed_stream(spark, data_dir), _land_batch(dest), ckpt)
    return landed_counts(spark, dest)


def landed_counts(spark: SparkSession, dest: str) -> DataFrame:
    """Rows landed per route under ``dest`` (every route listed, zero when empty)."""
    routes = spark.createDataFrame([(r,) for r in ALL_ROUTES], "route string")
    landed = (spark.read.format("text").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.json").load(dest)
              .select(F.regexp_extract(F.col("_metadata.file_path"), r"/([a-z]+)/json/batch_id=", 1)
                      .alias("route"))
              .groupBy("route").agg(F.count(F.lit(1)).alias("rows")))
    return routes.join(landed, "route", "left").select(
        "route", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


SENSOR_DAILY_READINGS_SQL = """
WITH i AS (
  SELECT seq, payload FROM city_feed
  WHERE lower(trim(event_type, ' ')) = 'iot' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND payload->>'sensorId' IS NOT NULL),
d AS (SELECT payload, max(seq) AS seq FROM i GROUP BY payload)
SELECT payload->>'sensorId' AS sensor_id, payload->>'sensorType' AS sensor_type,
       CAST(substr(payload->>'timestamp', 1, 10) AS DATE) AS day, count(*) AS readings,
       avg(TRY_CAST(payload->>'batteryLevel' AS DOUBLE)) AS avg_battery,
       arg_max(payload->>'status', (CAST(payload->>'timestamp' AS TIMESTAMP), seq)) AS last_status
FROM d GROUP BY ALL
"""

ROUTE_EVENTS_SQL = """
WITH r(route) AS (VALUES ('iot'), ('emergency'), ('feedback'), ('weather'), ('traffic'), ('unknown'),
                         ('quarantine')),
t AS (SELECT CASE WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
                  THEN 'quarantine'
                  WHEN lower(trim(event_type, ' ')) IN ('iot', 'emergency', 'feedback', 'weather', 'traffic')
                  THEN lower(trim(event_type, ' ')) ELSE 'unknown' END AS route
      FROM city_feed)
SELECT r.route, CAST(count(t.route) AS BIGINT) AS rows FROM r LEFT JOIN t ON r.route = t.route GROUP BY r.route
"""

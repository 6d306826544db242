"""Stateful purchase-stream jobs: running counts, hourly windows, retry
removal, sessions and an exactly-once landing in the lake.

Event-time jobs use a watermark so that state stays bounded; the default
allowed lateness covers records up to three hours older than records
already seen.  Windows and sessions are appended once final.  A bounded
replay ends with the newest windows and sessions still open (no later
record moves the watermark past them), so ``final_*`` helpers return the
appended rows together with the open ones read from the query's state
store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import decode_utf8
from lakeshore.streaming.topic import Topic, run_until_caught_up, settings, topic_source

LATENESS = "3 hours"
SESSION_GAP = "30 minutes"
RETRY_WINDOW_SECONDS = 1


def _ntz(col: str):
    """UTC wall-clock time of an instant, as TIMESTAMP_NTZ, whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.col(col)), epoch)


def _open_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Rows still held in the state of the query checkpointed at ``checkpoint``."""
    try:
        return spark.read.format("statestore").load(checkpoint)
    except AnalysisException:  # no stateful batch has run yet
        return None


# --------------------------------------------------------------------------
# Running counts per user and product

def purchase_counts(stream: DataFrame) -> DataFrame:
    """Records per (user, product); null keys are left out, retries count."""
    return (stream.where(F.col("key").isNotNull())
            .select(decode_utf8("key").alias("user"), decode_utf8("value").alias("product"))
            .groupBy("user", "product").agg(F.count(F.lit(1)).alias("purchases")))


COUNTS_SCHEMA = "user string, product string, purchases bigint, batch_id long"
#: Every so many batches the changes are merged into a whole table.
BATCHES_PER_TABLE = 20


def _latest(log: DataFrame) -> DataFrame:
    return log.groupBy("user", "product").agg(F.max_by("purchases", "batch_id").alias("purchases"))


def _write_counts(target: str, batches_per_table: int):
    def write(changed: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, overwritten on a retry of that batch.
        if batch_id and batch_id % batches_per_table == 0:
            log = changed.sparkSession.read.schema(COUNTS_SCHEMA).parquet(target)
            log = log.where(F.col("batch_id").between(batch_id - batches_per_table, batch_id - 1))
            changed = _latest(log.unionByName(changed.withColumn("batch_id", F.lit(batch_id).cast("long"))))
        changed.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    return write


def run_purchase_counts(spark: SparkSession, topic: Topic, target: str, checkpoint: str,
                        batches_per_table: int = BATCHES_PER_TABLE) -> None:
    """Keep the counts up to date: each micro-batch appends the rows it changed, and
    every ``batches_per_table``-th one holds the whole table, so that readers need no
    older batch."""
    agg = purchase_counts(topic_source(spark, topic))
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(_write_counts(target, batches_per_table)),
                        checkpoint)


def latest_counts(spark: SparkSession, target: str, batches_per_table: int = BATCHES_PER_TABLE) -> DataFrame:
    """The current count per (user, product): its value in the latest batch that changed it."""
    log = spark.read.schema(COUNTS_SCHEMA).parquet(target)
    newest = log.agg(F.max("batch_id")).first()[0] or 0
    return _latest(log.where(F.col("batch_id") >= newest - newest % batches_per_table))


# --------------------------------------------------------------------------
# Hourly windows

def hourly_windows(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Records per product in tumbling one-hour event-time windows."""
    events = stream.withColumn("product", decode_utf8("value")).withWatermark("timestamp", lateness)
    return events.groupBy(F.window("timestamp", "1 hour").alias("window"), "product").agg(
        F.count(F.lit(1)).alias("purchases"))


WINDOW_COLUMNS = ["window_start", "window_end", "product", "purchases"]


def run_hourly_windows(spark: SparkSession, topic: Topic, target: str, checkpoint: str,
                       lateness: str = LATENESS) -> None:
    """Append each (hour, product) count to ``target`` once the watermark passes the hour."""
    counts = hourly_windows(topic_source(spark, topic), lateness).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "product", "purchases")
    run_until_caught_up(counts.writeStream.outputMode("append").format("parquet").option("path", target),
                        checkpoint)


def final_hourly_windows(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """Appended windows plus those still open, with wall-clock (NTZ) bounds."""
    out = spark.read.schema("window_start timestamp, window_end timestamp, product string, purchases bigint") \
        .parquet(target)
    state = _open_state(spark, checkpoint)
    if state is not None:
        out = out.unionByName(state.select(
            F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
            F.col("key.product").alias("product"), F.col("value.count").alias("purchases")))
    return out.select(_ntz("window_start").alias("window_start"), _ntz("window_end").alias("window_end"),
                      "product", "purchases")


# --------------------------------------------------------------------------
# Sessions

def purchase_sessions_of(stream: DataFrame, gap: str = SESSION_GAP, lateness: str = LATENESS) -> DataFrame:
    """Per user, records no more than ``gap`` apart form one session."""
    events = (stream.where(F.col("key").isNotNull()).withColumn("user", decode_utf8("key"))
              .withWatermark("timestamp", lateness))
    return events.groupBy("user", F.session_window("timestamp", gap).alias("session")).agg(
        F.count(F.lit(1)).alias("purchases"))


def run_sessions(spark: SparkSession, topic: Topic, target: str, checkpoint: str,
                 gap: str = SESSION_GAP, lateness: str = LATENESS) -> None:
    """Append each session to ``target`` once the watermark closes it."""
    sessions = purchase_sessions_of(topic_source(spark, topic), gap, lateness).select(
        "user", F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"),
        "purchases")
    # Each task merges its own records into sessions first, so that a busy user costs few rows in the shuffle.
    with settings(spark, {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"}):
        run_until_caught_up(sessions.writeStream.outputMode("append").format("parquet").option("path", target),
                            checkpoint)


def final_sessions(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """Closed sessions plus those still open."""
    out = spark.read.schema("user string, session_start timestamp, session_end timestamp, purchases bigint") \
        .parquet(target)
    state = _open_state(spark, checkpoint)
    if state is not None:
        out = out.unionByName(state.select(
            F.col("value.user").alias("user"), F.col("value.session_window.start").alias("session_start"),
            F.col("value.session_window.end").alias("session_end"), F.col("value.count").alias("purchases")))
    return out.select("user", _ntz("session_start").alias("session_start"),
                      _ntz("session_end").alias("session_end"), "purchases")


# --------------------------------------------------------------------------
# Retry removal

RECORD = ["topic", "partition", "offset", "key", "value", "timestamp"]
TAIL_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def drop_retry_copies(records: DataFrame, previous: DataFrame) -> DataFrame:
    """Records that are not producer-retry copies.

    A record at offset o is a copy when the record at o-1 of the same topic
    and partition has an equal key (nulls equal), an equal value and a
    timestamp at most one second earlier.  ``previous`` holds the last
    record per partition from earlier batches, so that pairs spanning a
    batch boundary are found.  The join is on (topic, partition, offset),
    so even one very busy partition spreads over many tasks.
    """
    pool = records.select(*RECORD).unionByName(previous.select(*RECORD))
    before = pool.select("topic", "partition", (F.col("offset") + 1).alias("offset"),
                         F.col("key").alias("p_key"), F.col("value").alias("p_value"),
                         F.col("timestamp").alias("p_ts"))
    joined = records.join(before, ["topic", "partition", "offset"], "left")
    copy = (F.col("p_key").eqNullSafe(F.col("key")) & F.col("p_value").eqNullSafe(F.col("value"))
            & (F.col("timestamp") >= F.col("p_ts"))
            & (F.col("timestamp") <= F.col("p_ts") + F.expr(f"INTERVAL {RETRY_WINDOW_SECONDS} SECONDS")))
    return joined.where(~F.coalesce(copy, F.lit(False))).select(*records.columns)


def last_per_partition(records: DataFrame) -> DataFrame:
    """The record with the highest offset of each (topic, partition)."""
    last = records.groupBy("topic", "partition").agg(F.max_by(F.struct(*RECORD), "offset").alias("r"))
    return last.select("r.*")


def _dedup_batch(target: str, tails: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(*RECORD).persist()
        # The previous batch left the last record of every partition seen so far.
        previous = (spark.read.schema(TAIL_SCHEMA).parquet(f"{tails}/{batch_id - 1}") if batch_id
                    else spark.createDataFrame([], TAIL_SCHEMA))
        drop_retry_copies(batch, previous).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        last_per_partition(batch.unionByName(previous)).write.mode("overwrite").parquet(f"{tails}/{batch_id}")
        batch.unpersist()
    return process


def run_dedup(spark: SparkSession, topic: Topic, target: str, checkpoint: str) -> None:
    """Write every record that is not a retry copy to ``target``, batch by batch."""
    run_until_caught_up(topic_source(spark, topic).writeStream.foreachBatch(_dedup_batch(target, f"{target}_tails")),
                        checkpoint)


def read_deduped(spark: SparkSession, target: str) -> DataFrame:
    rows = spark.read.schema("topic string, partition int, offset bigint, key binary, value binary, "
                             "timestamp timestamp, batch_id long").parquet(target)
    return rows.select("partition", "offset", "key", "value", _ntz("timestamp").alias("timestamp"))


# --------------------------------------------------------------------------
# Landing in the lake

LAKE_SCHEMA = ("partition int, offset bigint, user string, product string, event_time timestamp_ntz, "
               "event_date date")


def decoded_records(stream: DataFrame) -> DataFrame:
    return stream.select("partition", "offset", decode_utf8("key").alias("user"),
                         decode_utf8("value").alias("product"), _ntz("timestamp").alias("event_time"),
                         F.to_date(_ntz("timestamp")).alias("event_date"))


def run_to_lake(spark: SparkSession, topic: Topic, lake: str, checkpoint: str) -> None:
    """Append decoded records to the lake, partitioned by event date.  The file
    sink commits each batch in its log, so a restart neither loses nor repeats rows."""
    run_until_caught_up(decoded_records(topic_source(spark, topic)).writeStream.format("parquet")
                        .partitionBy("event_date").option("path", lake), checkpoint)


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.schema(LAKE_SCHEMA).parquet(lake)


# --------------------------------------------------------------------------
# Dead letters

def with_reason(records: DataFrame) -> DataFrame:
    """Add why a record can't be decoded; null for a usable one."""
    return records.withColumn("reason", F.when(F.col("key").isNull(), "null_key")
                              .when(decode_utf8("key").isNull(), "invalid_key")
                              .when(F.col("value").isNotNull() & decode_utf8("value").isNull(), "invalid_value"))


def run_dead_letters(spark: SparkSession, topic: Topic, usable: str, rejected: str, checkpoint: str) -> None:
    """Write decoded purchases to ``usable`` and undecodable records to ``rejected``.
    A repeated batch overwrites its own folders, so each record is written once."""
    def split(batch: DataFrame, batch_id: int) -> None:
        batch = with_reason(batch.select(*RECORD)).persist()
        good = batch.where("reason is null").select("topic", "partition", "offset", decode_utf8("key").alias("user"),
                                                    decode_utf8("value").alias("product"), "timestamp")
        good.write.mode("overwrite").parquet(f"{usable}/batch_id={batch_id}")
        batch.where("reason is not null").write.mode("overwrite").parquet(f"{rejected}/batch_id={batch_id}")
        batch.unpersist()

    run_until_caught_up(topic_source(spark, topic).writeStream.foreachBatch(split), checkpoint)


def read_rejected(spark: SparkSession, rejected: str) -> DataFrame:
    rows = spark.read.schema(f"{TAIL_SCHEMA}, reason string").parquet(rejected)
    return rows.select(*RECORD[:-1], _ntz("timestamp").alias("timestamp"), "reason")

"""Sender analysis: sessionization of unknown devices and heavy-hitter detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE
from furrow.functions.clock import MINUTE, micros_between, period_index
from furrow.operators.joins import Lookup
from furrow.operators.validation import resolve_sensor_ids, with_sent_id
from furrow.sources.batch_tables import SnapshotTable, UpsertTable
from furrow.sources.files import cached, create_scratch_dir, table_path
from furrow.sources.tables import with_event_hour
from furrow.streaming.feeds import create_archive_feed
from furrow.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_foreach_batch,
)

SESSION_GAP = 30 * MINUTE
MAX_COUNTERS = 1_000


def activity_table(spark: SparkSession, base: str) -> UpsertTable:
    schema = "sent_id string, first_time timestamp, last_time timestamp, messages bigint, event_hour bigint"
    return UpsertTable(
        spark, table_path(base, "unknown_sender_activity"), schema, "event_hour"
    )


def start_unknown_activity(
    senders: DataFrame, base: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one row per unknown sender id and 30-minute bucket in ``activity_table``.

    Messages in the same bucket always belong to the same session, so these rows are
    sufficient for sessionization, and each id has at most 48 of them per day.
    """
    table = activity_table(senders.sparkSession, base)

    def merge_activity(activity: DataFrame) -> DataFrame:
        by_bucket = activity.groupBy(
            "sent_id",
            "event_hour",
            period_index("first_time", SESSION_GAP).alias("slot"),
        )
        return by_bucket.agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            F.expr("sum(messages) AS messages"),
        ).drop("slot")

    stream = (
        senders.filter("NOT known")
        .selectExpr(
            "sent_id",
            "record_time AS first_time",
            "record_time AS last_time",
            "1L AS messages",
        )
        .transform(with_event_hour, "first_time")
    )
    return start_foreach_batch(
        stream,
        table.checkpoint,
        lambda df, batch_id: table.upsert(merge_activity(df), batch_id, merge_activity),
        trigger,
    )


def sessionize(activity: DataFrame) -> DataFrame:
    """Group each sender's activity into sessions, starting a new one after any gap longer than ``SESSION_GAP``."""
    sender_window = Window.partitionBy("sent_id").orderBy("first_time")
    is_new_session = (
        micros_between(F.lag("last_time").over(sender_window), "first_time")
        > SESSION_GAP
    )
    return (
        activity.withColumn(
            "session_no", F.count_if(is_new_session).over(sender_window)
        )
        .groupBy("sent_id", "session_no")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            F.sum("messages").alias("messages"),
        )
        .drop("session_no")
    )


def counters_table(spark: SparkSession, base: str) -> SnapshotTable:
    schema = "sent_id string, counter bigint, discounted bigint, total_messages bigint"
    return SnapshotTable(spark, table_path(base, "sender_counters"), schema)


def start_sender_counters(
    messages: DataFrame,
    base: str,
    counters: int = MAX_COUNTERS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of sender ids in ``counters_table``, with at most ``counters`` rows.

    Each batch's counts are merged in. If the summary is then full, only the top counts are
    kept and each is decremented by their minimum. An id's true count is between ``counter``
    and ``counter + discounted``, where ``discounted`` is at most ``total_messages / counters``.
    """
    table = counters_table(messages.sparkSession, base)

    def update_counters(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = table.read(before=batch_id)
        previous_decrement, previous_total = previous_df.select(
            "discounted", "total_messages"
        ).first() or (0, 0)
        counts = batch_df.selectExpr("sent_id", "1L AS counter").union(
            previous_df.select("sent_id", "counter")
        )
        merged_counts = counts.groupBy("sent_id").agg(F.sum("counter").alias("counter"))
        with cached(
            merged_counts.orderBy(F.desc("counter"), "sent_id").limit(counters)
        ) as top_counts:
            decrement = top_counts.selectExpr(
                f"if(count(*) = {counters}, min(counter), 0)"
            ).first()[0]
            summary = top_counts.selectExpr(
                "sent_id",
                f"counter - {decrement} AS counter",
                f"{previous_decrement + decrement}L AS discounted",
                f"{previous_total + batch_df.count()}L AS total_messages",
            )
            table.write(summary, batch_id)

    return start_foreach_batch(
        with_sent_id(messages).select("sent_id"),
        table.checkpoint,
        update_counters,
        trigger,
    )


def find_heavy_hitters(
    counters: DataFrame, known_sensors: Lookup, share: float
) -> DataFrame:
    """Return the sender ids whose upper-bound count is at least ``share`` of all messages."""
    candidates = counters.withColumn(
        "estimated_messages", F.expr("counter + discounted")
    ).filter(F.expr("estimated_messages / total_messages") >= share)
    return resolve_sensor_ids(candidates, known_sensors).select(
        "sent_id", "estimated_messages", "known", "total_messages"
    )


def stream_unknown_sender_sessions(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Sessionize messages from unknown senders. A late message can still merge two sessions."""
    base = base or create_scratch_dir(spark)
    await_all(
        [
            start_unknown_activity(
                create_archive_feed(spark, data_dir).senders(CLIMATE), base
            )
        ]
    )
    return sessionize(activity_table(spark, base).read())


def stream_heavy_senders(
    spark: SparkSession, data_dir: str, share: float = 0.005, base: str | None = None
) -> DataFrame:
    """Find heavy hitters on the temperature topic using a bounded number of counters."""
    if share * MAX_COUNTERS <= 1:
        raise ValueError(
            f"{MAX_COUNTERS} counters can only find shares above {1 / MAX_COUNTERS}"
        )
    base = base or create_scratch_dir(spark)
    feed = create_archive_feed(spark, data_dir)
    await_all([start_sender_counters(feed.messages(CLIMATE), base)])
    return find_heavy_hitters(counters_table(spark, base).read(), feed.known, share)

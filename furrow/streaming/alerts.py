"""Stateful per-sensor alerts: silence detection and CO2 alarms.

State is a table with one row per sensor, versioned by batch ID, so a retried batch
starts from the same state as its first attempt. Unlike a per-key state function, this
never sends all rows of a hot key through one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.families import CLIMATE, CO2, GAS
from furrow.functions.clock import HOUR
from furrow.operators.joins import salted_join, union_by_name
from furrow.operators.sequences import with_previous
from furrow.operators.series import Series
from furrow.operators.slicing import TimeSlicing
from furrow.sources.batch_tables import AppendTable, SnapshotTable
from furrow.sources.files import cached, create_scratch_dir, table_path
from furrow.streaming.feeds import replay_deliveries
from furrow.streaming.sinks import AVAILABLE_NOW, Trigger, start_foreach_batch


def silence_alerts_table(spark: SparkSession, base: str) -> AppendTable:
    schema = "batch_no int, sensor_id string, alert string, last_seen timestamp, stream_time timestamp"
    return AppendTable(spark, table_path(base, "silence_alerts"), schema)


def start_silence_alerts(
    readings: DataFrame,
    base: str,
    silence_timeout: int = 2 * HOUR,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Alert when a sensor lags the fleet's latest reading by more than ``silence_timeout``, and when it recovers."""
    alerts_table = silence_alerts_table(readings.sparkSession, base)
    schema = (
        "sensor_id string, last_seen timestamp, seen_before timestamp, batch_no int"
    )
    state_table = SnapshotTable(
        readings.sparkSession, table_path(base, "silence_state"), schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read(before=batch_id).selectExpr(
            "sensor_id", "last_seen AS seen_before"
        )
        new_state = (
            union_by_name([batch, previous_state])
            .groupBy("sensor_id")
            .agg(
                F.expr("greatest(max(event_time), max(seen_before)) AS last_seen"),
                F.expr("max(seen_before) AS seen_before"),
                F.expr("max(batch_no) AS batch_no"),
            )
        )
        state_table.write(new_state, batch_id)

        state = state_table.read(before=batch_id + 1)
        fleet = state.selectExpr(
            "struct(max(last_seen) AS now, max(seen_before) AS before, max(batch_no) AS batch_no)"
        )
        is_silent = (
            f"unix_micros(fleet.now) - unix_micros(last_seen) > {silence_timeout}"
        )
        was_silent = f"coalesce(unix_micros(fleet.before) - unix_micros(seen_before) > {silence_timeout}, false)"
        transitions = (
            state.withColumn("fleet", fleet.scalar())
            .filter(f"({is_silent}) != {was_silent}")
            .selectExpr(
                "fleet.batch_no",
                "sensor_id",
                f"if({is_silent}, 'silent', 'recovered') AS alert",
                "last_seen",
                "fleet.now AS stream_time",
            )
        )
        alerts_table.write(transitions, batch_id)

    return start_foreach_batch(
        readings.select("sensor_id", "event_time", "batch_no"),
        alerts_table.checkpoint,
        process_batch,
        trigger,
    )


def co2_alarms_table(spark: SparkSession, base: str) -> AppendTable:
    schema = (
        "sensor_id string, event_time timestamp, alarm string, co2 double, batch_no int"
    )
    return AppendTable(spark, table_path(base, "co2_alarms"), schema)


def start_co2_alarms(
    readings: DataFrame,
    base: str,
    raise_above: float = 1000.0,
    clear_below: float = 800.0,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Log when a sensor's ventilation alarm is raised or cleared, with hysteresis between the two thresholds.

    The latest reading outside the thresholds determines the alarm state, so a transition
    is any such reading whose state differs from the previous one. Late readings, at or
    before the sensor's latest event time in earlier batches, are ignored.
    """
    alarms_table = co2_alarms_table(readings.sparkSession, base)
    schema = (
        "sensor_id string, handled_until timestamp, changed_at timestamp, is_on boolean"
    )
    state_table = SnapshotTable(
        readings.sparkSession, table_path(base, "co2_alarm_state"), schema
    )
    is_high_expr = f"CASE WHEN co2 > {raise_above} THEN true WHEN co2 < {clear_below} THEN false END"

    def detect_transitions(
        points: DataFrame, key: str, state: DataFrame, slicing: TimeSlicing | None
    ) -> DataFrame:
        joined = (
            points.join(state, key, "left")
            if slicing is None
            else salted_join(points, state, [key], "left")
        )
        outside_thresholds = joined.withColumn("is_high", F.expr(is_high_expr)).filter(
            "is_high IS NOT NULL AND (handled_until IS NULL OR event_time > handled_until)"
        )
        return (
            with_previous(outside_thresholds, key, "is_high", slicing=slicing)
            .filter("is_high != coalesce(previous.is_high, is_on, false)")
            .selectExpr(
                key,
                "event_time",
                "if(is_high, 'raised', 'cleared') AS alarm",
                "co2",
                "batch_no",
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read(before=batch_id)
        with cached(batch):
            series = Series(
                batch,
                "sensor_id",
                F.expr("max(co2) AS co2"),
                F.expr("max(batch_no) AS batch_no"),
            )
            alarms_table.write(
                series.in_order(detect_transitions, previous_state), batch_id
            )
            processed_times = batch.selectExpr(
                "sensor_id", "event_time AS handled_until"
            )
            batch_alarms = alarms_table.read_batch(batch_id)
            transitions = batch_alarms.selectExpr(
                "sensor_id", "event_time AS changed_at", "alarm = 'raised' AS is_on"
            )
            new_state = (
                union_by_name([previous_state, processed_times, transitions])
                .groupBy("sensor_id")
                .agg(
                    F.expr("max(handled_until) AS handled_until"),
                    F.expr("max(changed_at) AS changed_at"),
                    F.expr("max_by(is_on, changed_at) AS is_on"),
                )
            )
            state_table.write(new_state, batch_id)

    stream = readings.filter(CO2.is_plausible()).select(
        "sensor_id", "event_time", "co2", "batch_no"
    )
    return start_foreach_batch(stream, alarms_table.checkpoint, process_batch, trigger)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained deliveries and return all ``silent`` and ``recovered`` alerts for temperature sensors."""
    base = create_scratch_dir(spark)
    replay_deliveries(
        spark,
        data_dir,
        CLIMATE,
        lambda feed, trigger: start_silence_alerts(
            feed.readings(CLIMATE), base, trigger=trigger
        ),
    )
    return silence_alerts_table(spark, base).read()


def stream_co2_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained deliveries and return every ``raised`` and ``cleared`` ventilation alarm."""
    base = create_scratch_dir(spark)
    replay_deliveries(
        spark,
        data_dir,
        GAS,
        lambda feed, trigger: start_co2_alarms(
            feed.readings(GAS), base, trigger=trigger
        ),
    )
    return co2_alarms_table(spark, base).read()

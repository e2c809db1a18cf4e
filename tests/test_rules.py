"""Edge cases for each job's business rules, with hand-computed expected results. All messages and readings are synthetic."""

import json
import math
from datetime import UTC, date, datetime, timedelta

import pytest

from furrow.models.baselines import (
    calibration_offsets,
    measure_distribution_shift,
    sigma_clipped_baselines,
)
from furrow.plans import agronomy, exchange, maintenance, timing
from furrow.streaming import alerts, change_feed, daily_climate, ingest
from tests.comparing import assert_same_rows
from tests.fleets import (
    INF,
    NAN,
    START,
    at,
    document,
    known_sensors,
    make_listing,
    write_fleet,
)

TODAY = START.date()


def messages(*records: tuple[int, str, datetime]) -> list[tuple]:
    """Build message envelopes from (batch number, payload, record time) tuples."""
    return [
        (offset, 0, None, payload, time, batch_no)
        for offset, (batch_no, payload, time) in enumerate(records)
    ]


def make_on_time_envelopes(*records: tuple[int, int, object, str]) -> list[tuple]:
    """Build envelopes with no clock skew from (batch number, sensor number, measures, time of day) tuples."""
    return messages(
        *(
            (batch_no, f"sensor{n},{values},{at(time)}", at(time))
            for batch_no, n, values, time in records
        )
    )


@pytest.fixture
def fleet(tmp_path):
    return lambda **tables: write_fleet(
        tmp_path / "data", known_sensors=known_sensors(3), **tables
    )


@pytest.fixture(params=["spark", "spark_as_if_huge"])
def any_size(request):
    return request.getfixturevalue(request.param)


def test_merge_prefers_latest_batch_then_max_value_then_first_listing(spark, fleet):
    data_dir = fleet(
        zone_registry=[
            (
                0,
                document(
                    {
                        None: [make_listing(1)],
                        9: [make_listing(1)],
                        10: [make_listing(1)],
                    }
                ),
            )
        ],
        co2_history=[
            ("Sensor1", at("01:00"), 900.0, 5),
            ("Sensor1", at("04:00"), None, 1),
            ("Sensor1", at("04:00"), 1.0),
        ],
        co2_messages=make_on_time_envelopes(
            *[(0, 1, 400, "01:00"), (0, 1, 700, "02:00")],
            *[
                (1, 1, 500, "02:00"),
                (1, 1, "NaN", "03:00"),
                (1, 1, "Infinity", "03:00"),
            ],
        ),
    )
    merged = ingest.co2_zone_merge(spark, data_dir).select(
        "event_time", "co2", "zone_code"
    )
    assert_same_rows(
        merged,
        [
            (at("01:00"), 400.0, 9),
            (at("02:00"), 500.0, 9),
            (at("03:00"), NAN, 9),
            (at("04:00"), 1.0, None),
        ],
    )


def test_external_reader_sees_current_rows_without_duplicates_after_each_batch(
    spark, fleet
):
    data_dir = fleet(
        co2_history=[
            ("Sensor2", at("23:00", -1), 300.0, 5),
            ("Sensor1", at("01:00"), 900.0, 5),
        ],
        co2_messages=make_on_time_envelopes(
            (0, 1, 400, "01:00"),
            (4, 1, 600, "01:00"),
            (4, 2, "NaN", "02:00"),
            (5, 9, 1, "03:00"),
        ),
    )
    expected = [
        ("co2", batch_no, date(2025, 4, 10), 1, 1, 0, 300.0) for batch_no in (0, 4, 5)
    ]
    expected += [
        ("co2", 0, TODAY, 1, 1, 1, 400.0),
        ("co2", 4, TODAY, 2, 2, 2, 600.0),
        ("co2", 5, TODAY, 2, 2, 2, 600.0),
    ]
    assert_same_rows(ingest.share_merge_tables(spark, data_dir), expected)


def test_alarms_use_exclusive_thresholds_and_ignore_stale_readings(spark, fleet):
    first_batch = [
        (0, 1, 1000, "01:00"),
        (0, 1, 700, "02:00"),
        (0, 1, 1001, "02:00"),
        (0, 1, 800, "03:00"),
    ]
    second_batch = [
        (1, 1, 100, "03:00"),
        (1, 1, -5, "03:30"),
        (1, 1, 799, "04:00"),
        (1, 1, 10_001, "05:00"),
    ]
    result = alerts.stream_co2_alarms(
        spark, fleet(co2_messages=make_on_time_envelopes(*first_batch, *second_batch))
    )
    assert_same_rows(
        result,
        [
            ("Sensor1", at("02:00"), "raised", 1001.0, 0),
            ("Sensor1", at("04:00"), "cleared", 799.0, 1),
        ],
    )


def test_silence_alert_fires_after_more_than_two_hours_and_late_reading_can_clear_it(
    spark, fleet
):
    records = [
        (0, 1, "01:00"),
        (0, 2, "03:00"),
        (1, 2, "03:01"),
        (2, 1, "01:01"),
        (2, 3, "00:30"),
    ]
    data_dir = fleet(
        temperature_humidity_messages=make_on_time_envelopes(
            *((batch, n, "5,50", time) for batch, n, time in records)
        )
    )
    expected = [
        (1, "Sensor1", "silent", "01:00"),
        (2, "Sensor1", "recovered", "01:01"),
        (2, "Sensor3", "silent", "00:30"),
    ]
    assert_same_rows(
        alerts.stream_silence_alerts(spark, data_dir),
        [(*row, at(last_seen), at("03:01")) for *row, last_seen in expected],
    )


def test_change_feed_updates_stored_nulls_and_treats_nans_as_equal(spark, fleet):
    data_dir = fleet(
        co2_history=[
            ("Sensor1", at("01:00"), None),
            ("Sensor1", at("02:00"), NAN),
            ("Sensor1", at("02:00"), 5.0),
        ],
        co2_messages=make_on_time_envelopes(
            *[(0, 1, 400, "01:00"), (0, 1, "NaN", "02:00"), (0, 1, 600, "03:00")],
            *[(1, 1, 400, "01:00"), (1, 1, 500, "03:00")],
        ),
    )
    expected = [
        (0, "01:00", "update", None, 400.0),
        (0, "03:00", "insert", None, 600.0),
        (1, "03:00", "update", 600.0, 500.0),
    ]
    result = change_feed.merge_change_feed(spark, data_dir)
    assert_same_rows(
        result,
        [
            (batch_no, "Sensor1", at(time), *change)
            for batch_no, time, *change in expected
        ],
    )


def test_daily_climate_deduplicates_readings_and_weights_sensors_and_hours_equally(
    spark, fleet
):
    sensor1_records = [
        (0, 1, "10,50", "01:00"),
        (1, 1, "10,99", "01:00"),
        (1, 1, "10,50", "01:10"),
        (1, 1, "16,50", "01:10"),
    ]
    data_dir = fleet(
        zone_registry=[
            (0, document({7: [make_listing(1), make_listing(1), make_listing(2)]}))
        ],
        temperature_humidity_messages=make_on_time_envelopes(
            *sensor1_records,
            (0, 2, "20,50", "01:59"),
            (0, 2, "30,50", "02:00"),
            (0, 2, "61,50", "03:00"),
            (0, 3, "5,50", "01:00"),
        ),
    )
    assert_same_rows(
        daily_climate.stream_daily_climate_from_raw(spark, data_dir),
        [(7, TODAY, 5, 2, 23.0, 16.0, 30.0)],
    )


def test_calibration_runs_exactly_ten_iterations_on_shared_hours(spark, fleet):
    # A reads 2 above B in one hour and B 2 above C in another, so each iteration halves the distance to 2, 0 and -2.
    readings = [
        ("A", "01:00", 12.0),
        ("B", "01:00", 10.0),
        ("B", "02:00", 22.0),
        ("C", "02:00", 20.0),
        ("A", "03:00", 50.0),
    ]
    data_dir = fleet(
        temperature_humidity_history=[
            (sensor_id, at(time), value, None, 1) for sensor_id, time, value in readings
        ]
    )
    offset = 2 - 2 / 2**10
    assert_same_rows(
        calibration_offsets(spark, data_dir),
        [("A", 1, offset), ("B", 2, 0.0), ("C", 1, -offset)],
    )


def test_sigma_clipping_handles_extreme_outliers(any_size, fleet):
    values = [18.0, 19.0, 21.0, 22.0] * 15 + [1e200, -1.7e308]
    rows = [("Sensor1", START, value) for value in values] + [
        ("Sensor2", START, n * 1e300) for n in (-3, -1, 0, 1, 3)
    ]
    expected = [
        ("Sensor1", 62, 60, 2, 20.0, math.sqrt(150 / 59)),
        ("Sensor2", 5, 5, 0, 0.0, math.sqrt(5) * 1e300),
    ]
    assert_same_rows(
        sigma_clipped_baselines(any_size, fleet(temperature_humidity_history=rows)),
        expected,
    )


def test_median_clock_skew_is_exact_for_year_one_timestamps(any_size, fleet):
    envelopes = messages(
        *(
            (0, f"sensor1,400,0001-01-01 00:00:00.00000{n}", START)
            for n in (3, 4, 5, 6, 7, 9)
        )
    )
    skew_micros = (datetime.min - START) // timedelta(microseconds=1)
    expected = [
        ("co2", "Sensor1", 6, skew_micros + 3, skew_micros + 5, skew_micros + 9, True)
    ]
    assert_same_rows(
        timing.sensor_clock_skew(any_size, fleet(co2_messages=envelopes)), expected
    )


def test_clock_correction_uses_median_offset_when_stable_and_record_time_after_reset(
    spark, fleet
):
    skews = [
        timedelta(minutes=minutes) for minutes in (5, 119, 120, 121, 122, -(10**7))
    ]
    data_dir = fleet(
        co2_messages=messages(
            *((0, f"sensor1,400,{at('12:00') + skew}", at("12:00")) for skew in skews)
        )
    )
    expected = [(n, at(f"12:0{n - 1}"), "median_offset") for n in range(1, 5)] + [
        (5, at("12:00"), "record_time")
    ]
    assert_same_rows(
        timing.correct_device_clocks(spark, data_dir).select(
            "msg_offset", "corrected_time", "method"
        ),
        expected,
    )


def test_late_data_loss_uses_watermark_from_two_batches_earlier(spark, fleet):
    envelopes = make_on_time_envelopes(
        (0, 1, 400, "11:05"),
        (3, 1, 400, "10:10"),
        (4, 1, 400, "10:59"),
        (4, 1, 400, "11:00"),
    )
    result = timing.lateness_losses(
        spark, fleet(co2_messages=envelopes), minutes=(5, 6)
    )
    assert_same_rows(result, [("co2", 5, 4, 1, 0.25), ("co2", 6, 4, 0, 0.0)])


def test_hour_split_across_batches_is_compared_with_full_hour_mean(spark, fleet):
    records = [
        (0, 10, "10:00"),
        (0, 10, "10:20"),
        (1, 40, "10:59"),
        (1, 7, "11:00"),
        (2, 99, "11:30"),
    ]
    data_dir = fleet(
        temperature_humidity_messages=make_on_time_envelopes(
            *((batch, 1, f"{value},5", time) for batch, value, time in records)
        )
    )
    assert_same_rows(
        timing.split_hour_errors(spark, data_dir),
        [("Sensor1", at("10:00"), 2, 20.0, 20.0)],
    )


def test_reconciliation_deduplicates_timestamps_by_max_value(spark, fleet):
    stored = [
        ("01:00", 300.0),
        ("01:00", 400.0),
        ("02:00", NAN),
        ("03:00", None),
        ("04:00", 1.0),
        ("04:00", 1.0),
    ]
    incoming = [
        ("01:00", 400),
        ("02:00", "NaN"),
        ("03:00", 400),
        ("05:00", 400),
        ("05:00", 400),
    ]
    data_dir = fleet(
        co2_history=[("Sensor1", at(time), value) for time, value in stored],
        co2_messages=make_on_time_envelopes(
            *((0, 1, value, time) for time, value in incoming)
        ),
    )
    assert_same_rows(
        maintenance.reconcile_stored_readings(spark, data_dir),
        [("co2", TODAY, 2, 1, 1, 1)],
    )


def test_reading_is_rezoned_only_if_it_matches_none_of_its_sensor_listings(
    spark, fleet
):
    zone_fields = (None, "Zone None", None, None, "CO2")
    history = [
        ("Sensor1", START, 1.0, None, *zone_fields),
        ("Sensor1", START, 2.0, None, *zone_fields[:4], "co2"),
    ]
    data_dir = fleet(
        zone_registry=[
            (0, document({None: [make_listing(1, None, None)], 4: [make_listing(1)]}))
        ],
        temperature_humidity_history=[*history, ("Sensor2", START, 3.0, None, 8)],
    )
    result = maintenance.rezone_history(spark, data_dir).select(
        "temperature", "zone_code", "changed"
    )
    assert_same_rows(result, [(1.0, None, False), (2.0, 4, True), (3.0, 8, False)])


def test_distribution_shift_compares_empirical_cdfs(any_size, fleet):
    stored = [
        ("Sensor1", at("12:00", -1), value)
        for value in (100.0, 100.0, 200.0, 600.0, -1.0)
    ]
    data_dir = fleet(
        co2_history=[
            *stored,
            ("Sensor1", START, 9000.0),
            ("Sensor2", at("12:00", -1), 5.0),
        ],
        co2_messages=make_on_time_envelopes((0, 1, 200, "01:00"), (0, 1, 400, "02:00")),
    )
    # The empirical CDFs differ by 0.5 from 100 to 200, and by 0.25 from 200 to 600.
    expected = [
        ("co2", "Sensor1", 4, 2, 0.5, 150.0, 50.0),
        ("co2", "Sensor2", 1, 0, None, None, None),
    ]
    assert_same_rows(measure_distribution_shift(any_size, data_dir), expected)


def test_drydown_period_spans_three_hour_gap_and_ends_at_irrigation(any_size, fleet):
    decay_series = [(hour, 40 * 2 ** (-hour / 24)) for hour in (*range(11), 13)]
    short_series = [(hour, 50.0) for hour in range(14, 26)]
    rows = [
        ("Sensor1", START + timedelta(hours=hour), value)
        for hour, value in [*decay_series, (12, 0.0), *short_series]
    ]
    result = agronomy.soil_drydown_rates(
        any_size, fleet(soil_moisture_history=rows * 2)
    )
    assert_same_rows(
        result, [("Sensor1", START, at("13:00"), 12, 40.0, math.log(2), 1.0)]
    )


def test_farm_export_contains_only_its_own_zones_as_strict_json(spark, fleet, tmp_path):
    time = START + timedelta(microseconds=1)
    farm_doc = document({1: [make_listing(1)], 2: []})
    history = [
        ("Sensor1", time, -INF, 1, " a\n"),
        ("Sensor2", time, None, 2),
        ("Sensor3", time, NAN),
    ]
    data_dir = fleet(zone_registry=[(5, farm_doc), (6, farm_doc)], co2_history=history)
    manifest = exchange.export_farm_readings(spark, data_dir, str(tmp_path))
    expected = [(doc_id, "co2", 1, 1, time, time, 0, 1) for doc_id in (5, 6)] + [
        (None, "co2", 2, 2, time, time, 1, 1)
    ]
    assert_same_rows(manifest, expected)

    [file] = tmp_path.glob("farm_readings/farm=5/*.json")
    record = json.loads(file.read_text(), parse_constant=pytest.fail)
    assert (
        record["topic"],
        float(record["co2"]),
        record["zone_name"],
        record["latitude"],
    ) == ("co2", -INF, " a\n", None)
    assert datetime.fromisoformat(record["event_time"]) == time.replace(tzinfo=UTC)

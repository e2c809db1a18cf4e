"""Models beat their baselines on holdout data, avoid target leakage, and detect injected patterns."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from furrow.models import zone_matching
from furrow.models.diagnosis import diagnose_sensor_faults
from furrow.models.forecasts import forecast_hourly_temperature, predict_dry_soil
from furrow.models.imputation import impute_humidity
from furrow.models.microclimates import cluster_daily_profiles
from furrow.models.zone_matching import suggest_zones_for_unlisted
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows
from tests.fleets import START, at, document, known_sensors, make_listing, write_fleet

HOLDOUT_START = "TIMESTAMP '2025-04-08'"


def mean_absolute_error(pairs) -> float:
    return float(np.mean([abs(a - b) for a, b in pairs]))


def test_temperature_forecast_beats_persistence_baseline(spark, any_data):
    holdout_sql = f"""
        WITH hours AS (
            SELECT sensor_id, date_trunc('hour', event_time) AS hour, avg(temperature) AS mean
            FROM stored_air WHERE plausible GROUP BY ALL
        )
        SELECT sensor_id, now.hour, now.mean, before.mean
        FROM hours AS now JOIN hours AS before USING (sensor_id)
        WHERE now.hour = before.hour + INTERVAL 1 HOUR AND now.hour >= {HOLDOUT_START}
    """
    rows = collect_rows(forecast_hourly_temperature(spark, any_data))
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(any_data, holdout_sql))
    *_, actual, previous, predicted = zip(*rows)
    assert mean_absolute_error(zip(predicted, actual)) <= 0.7 * mean_absolute_error(
        zip(previous, actual)
    )


def test_dry_soil_forecast_beats_constant_baseline(spark, any_data):
    holdout_sql = f"""
        WITH hours AS (
            SELECT sensor_id, date_trunc('hour', event_time) AS hour, min(soil_moisture) AS low
            FROM stored_soil WHERE plausible GROUP BY ALL
        )
        SELECT sensor_id, now.hour, now.low, min(later.low) < 20
        FROM hours AS now JOIN hours AS later USING (sensor_id)
        WHERE date_diff('hour', now.hour, later.hour) BETWEEN 1 AND 12 AND now.low >= 20 AND now.hour >= {HOLDOUT_START}
        GROUP BY ALL
    """
    rows = collect_rows(predict_dry_soil(spark, any_data))
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(any_data, holdout_sql))
    outcome, probability = np.array([row[3:] for row in rows], float).T
    assert 0 <= probability.min() and probability.max() <= 1
    assert np.mean((probability - outcome) ** 2) <= 0.7 * outcome.var()


def test_imputed_humidity_beats_sensor_mean_baseline(spark, any_data):
    holdout_sql = f"""
        WITH points AS (
            SELECT sensor_id, event_time, max(temperature) AS temperature,
                   max(humidity) FILTER (humidity BETWEEN 0 AND 100) AS humidity
            FROM stored_air WHERE plausible GROUP BY ALL
        )
        SELECT *, coalesce(avg(humidity) FILTER (event_time < {HOLDOUT_START}) OVER (PARTITION BY sensor_id),
                           avg(humidity) FILTER (event_time < {HOLDOUT_START}) OVER ())
        FROM points QUALIFY event_time >= {HOLDOUT_START}
    """
    rows = collect_rows(impute_humidity(spark, any_data))
    baseline = fetch_sql_rows(any_data, holdout_sql)
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in baseline])
    assert all(0 <= row[4] <= 100 for row in rows)
    mae, baseline_mae = (
        mean_absolute_error(row[3:] for row in result if row[3] is not None)
        for result in (rows, baseline)
    )
    assert mae <= 0.8 * baseline_mae


@pytest.mark.parametrize(
    "job, table, stored, measure",
    [
        (
            forecast_hourly_temperature,
            "temperature_humidity_history",
            "stored_air",
            "temperature",
        ),
        (predict_dry_soil, "soil_moisture_history", "stored_soil", "soil_moisture"),
        (impute_humidity, "temperature_humidity_history", "stored_air", "humidity"),
    ],
    ids=["temperature", "dry soil", "humidity"],
)
def test_predictions_have_no_target_leakage(
    spark, awkward_data, tmp_path, job, table, stored, measure
):
    perturbation_start = at("12:00", -2)
    last_unaffected = {
        "temperature": perturbation_start,
        "soil_moisture": at("11:00", -2),
        "humidity": at("00:00", 1),
    }
    halved_expr = f"if(event_time >= '{perturbation_start}' AND {measure} BETWEEN 0 AND 60, {measure} / 2, {measure})"
    rows = fetch_sql_rows(
        awkward_data,
        f"SELECT * EXCLUDE (plausible) REPLACE ({halved_expr} AS {measure}) FROM {stored}",
    )

    def get_predictions(data_dir: str) -> list[tuple]:
        return [
            (*row[:2], row[-1])
            for row in collect_rows(job(spark, data_dir))
            if row[1] <= last_unaffected[measure]
        ]

    original = get_predictions(awkward_data)
    assert original
    assert_same_rows(get_predictions(write_fleet(tmp_path, **{table: rows})), original)


def test_microclimate_clusters_are_compact_and_assigned_by_nearest_centroid(
    spark, any_data
):
    profiles_sql = """
        SELECT sensor_id, list(mean ORDER BY hour)
        FROM (SELECT sensor_id, hour(event_time) AS hour, avg(temperature) AS mean
              FROM stored_air WHERE plausible GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24
    """
    expected_ids, profiles = map(
        np.array, zip(*sorted(fetch_sql_rows(any_data, profiles_sql)))
    )
    result = sorted(collect_rows(cluster_daily_profiles(spark, any_data)))
    sensor_ids, means, ranges, clusters, distances = map(np.array, zip(*result))
    centroids = np.array([profiles[clusters == n].mean(axis=0) for n in range(4)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert list(sensor_ids) == list(expected_ids) and set(clusters) == {0, 1, 2, 3}
    assert np.allclose(means, profiles.mean(axis=1)) and np.allclose(
        ranges, np.ptp(profiles, axis=1)
    )
    assert np.allclose(
        distances, centroid_distances[np.arange(len(expected_ids)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.98
    assert (distances**2).sum() <= 0.35 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("variety", [1, 0.02], ids=["well apart", "crowded"])
def test_zone_suggestions_approximate_exact_nearest_neighbours(
    spark, tmp_path, variety
):
    rng, rows = random.Random(3), []
    for zone in range(600):
        level, amplitude, phase = (
            low + rng.uniform(0, variety * span)
            for low, span in ((5, 20), (2, 7), (0, 1))
        )
        curve = [
            level + amplitude * math.sin(hour / 4 + phase) + rng.gauss(0, 0.7)
            for hour in range(72)
        ]
        rows += [
            (f"Listed{zone}", START + timedelta(hours=n), value, None, zone)
            for n, value in enumerate(curve)
        ]
        if zone < 60:
            sampled_hours = rng.sample(range(72), rng.choice((23, 24, 50, 72)))
            rows += [
                (
                    f"Unlisted{zone}",
                    START + timedelta(hours=n),
                    curve[n] + rng.gauss(0, 0.3),
                )
                for n in sampled_hours
            ]
    data_dir = write_fleet(
        tmp_path, temperature_humidity_history=rows + [("Listed0", START, 9.0)]
    )
    all_pairs_sql = """
        SELECT sensor.sensor_id, zoned.zone_code, count(*), avg(abs(sensor.temperature - zoned.temperature))
        FROM stored_air AS sensor JOIN stored_air AS zoned USING (event_time)
        WHERE sensor.sensor_id LIKE 'Unlisted%' AND zoned.zone_code IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 24
    """
    candidates = {}
    for sensor_id, zone_code, *metrics in fetch_sql_rows(data_dir, all_pairs_sql):
        candidates.setdefault(sensor_id, {})[zone_code] = metrics

    suggestions = collect_rows(suggest_zones_for_unlisted(spark, data_dir))
    num_within_tolerance = 0
    assert sorted(row[0] for row in suggestions) == sorted(candidates)
    for sensor_id, zone_code, *metrics in suggestions:
        assert metrics == pytest.approx(candidates[sensor_id][zone_code])
        num_within_tolerance += (
            metrics[1]
            <= 1.25 * min(distance for _, distance in candidates[sensor_id].values())
            + 0.05
        )
    assert num_within_tolerance >= 0.9 * len(suggestions)


def test_sensors_without_candidates_are_not_compared_with_every_zone(
    spark, tmp_path, monkeypatch
):
    # All series share 23 hours, and their other readings fall on the same days. Only one sensor-zone pair shares 24.
    rng = random.Random(5)
    shared_hours = range(23)
    pair_counts = []
    schedules = [
        (f"Listed{zone}", zone, [*shared_hours, *range(24, 72, 2)])
        for zone in range(300)
    ]
    schedules += [
        (f"Unlisted{n}", None, [*shared_hours, *range(25, 72, 2)]) for n in range(20)
    ]
    schedules += [
        ("Far", 999, [*shared_hours, 23]),
        ("Lucky", None, [*shared_hours, 23]),
    ]
    rows = [
        (
            sensor_id,
            START + timedelta(hours=hour),
            rng.gauss(50 if sensor_id == "Far" else 10, 2),
            None,
            zone,
        )
        for sensor_id, zone, hours in schedules
        for hour in hours
    ]

    def closest_spy(day_pairs, min_hours, original=zone_matching._closest):
        pair_counts.append(
            day_pairs.select("sensor_id", "zone_code").distinct().count()
        )
        return original(day_pairs, min_hours)

    monkeypatch.setattr(zone_matching, "_closest", closest_spy)
    data_dir = write_fleet(tmp_path, temperature_humidity_history=rows)
    suggestions = suggest_zones_for_unlisted(spark, data_dir, trees=2, bucket_zones=4)
    assert_same_rows(suggestions.drop("distance"), [("Lucky", 999, 24)])
    assert sum(pair_counts) <= 21 * 2 * 4 + 1


@pytest.mark.parametrize(
    "job", [diagnose_sensor_faults, impute_humidity, suggest_zones_for_unlisted]
)
def test_large_table_code_paths_match_default_results(
    spark, spark_as_if_huge, awkward_data, job
):
    expected = collect_rows(job(spark, awkward_data))
    assert expected
    assert_same_rows(job(spark_as_if_huge, awkward_data), expected)


def test_injected_faults_are_classified_and_ranked_first(spark, tmp_path):
    injected_faults = [
        "malformed_messages",
        "implausible_values",
        "wrong_clock",
        "frozen_value",
        "erratic_values",
    ]
    injected_faults += ["dropouts", "silent", "offset", "drift", "never_reported"]
    faults = dict(enumerate(injected_faults + ["none"] * 50, 1))
    rng, history, messages = random.Random(11), [], []
    for n, fault in faults.items():
        for hour in range(-240, 48):
            time = START + timedelta(hours=hour)
            baseline = 12 + 4 * math.sin(hour * math.pi / 12) + rng.gauss(0, 0.2)
            value = {
                "implausible_values": -999.0 if hour % 5 == 0 else baseline,
                "frozen_value": 12.0,
                "erratic_values": baseline
                + (rng.choice((-9, 9)) if hour % 3 == 0 else 0),
                "dropouts": None if hour % 24 < 10 else baseline,
                "silent": None if hour > 0 else baseline,
                "offset": baseline + 4,
                "drift": baseline + (hour + 96) / 60,
                "never_reported": None,
            }.get(fault, baseline)
            if value is not None and hour < 0:
                history.append((f"Sensor{n}", time, value, 60.0))
            elif value is not None:
                # Synthetic payloads, some intentionally corrupted.
                payload_value = (
                    "n/a" if fault == "malformed_messages" and hour % 2 else value
                )
                device_time = time - timedelta(hours=2 * (fault == "wrong_clock"))
                messages.append(
                    (
                        len(messages),
                        0,
                        None,
                        f"sensor{n},{payload_value},60,{device_time}",
                        time,
                        0,
                    )
                )
    data_dir = write_fleet(
        tmp_path,
        known_sensors=known_sensors(len(faults)),
        zone_registry=[
            (
                0,
                document(
                    {
                        zone: [make_listing(n) for n in faults if n % 10 == zone]
                        for zone in range(10)
                    }
                ),
            )
        ],
        temperature_humidity_history=history,
        temperature_humidity_messages=messages,
    )
    diagnoses = collect_rows(
        diagnose_sensor_faults(spark, data_dir).select(
            "sensor_id", "likely_fault", "visit_rank"
        )
    )
    assert {sensor_id: fault for sensor_id, fault, _ in diagnoses} == {
        f"Sensor{n}": faults[n] for n in faults
    }
    assert all(
        (rank <= len(injected_faults)) == (fault != "none")
        for _, fault, rank in diagnoses
    )


def test_diagnosis_detects_humidity_faults_and_long_outages_and_ranks_by_severity(
    spark, tmp_path
):
    rng, history = random.Random(13), []
    for n in range(1, 61):
        for hour in (*range(-1200, -1150), *range(-1150 if n != 5 else -50, 0)):
            temperature = 12 + rng.gauss(0, 0.2)
            humidity = 50 + 8 * math.sin(hour * math.pi / 12) + rng.gauss(0, 0.2)
            humidity = {1: 50.0, 2: humidity + (hour + 600) / 33}.get(n, humidity)
            history.append(
                (
                    f"Sensor{n}",
                    START + timedelta(hours=hour),
                    temperature + {3: 35, 4: 45}.get(n, 0),
                    humidity,
                )
            )
    # Synthetic messages with an invalid time field. Validation does not read it, so all are accepted.
    messages = [
        (n, 0, None, f"sensor6,12,48,2025-04-10T23:00:{n:02}", at("23:00", -1), 0)
        for n in range(48)
    ]
    data_dir = write_fleet(
        tmp_path,
        known_sensors=known_sensors(60),
        zone_registry=[
            (
                0,
                document(
                    {
                        zone: [make_listing(n) for n in range(zone, 61, 10)]
                        for zone in range(1, 11)
                    }
                ),
            )
        ],
        temperature_humidity_history=history,
        temperature_humidity_messages=messages,
        co2_history=[
            ("Sensor7", time, 400.0)
            for time in (START.replace(year=2000), at("23:00", -1))
        ],
    )
    faulty = (
        diagnose_sensor_faults(spark, data_dir)
        .filter("likely_fault != 'none'")
        .orderBy("visit_rank")
        .collect()
    )
    assert [
        (row.sensor_id, row.visit_rank, row.severity > 100) for row in faulty[:2]
    ] == [
        ("Sensor4", 1, True),
        ("Sensor3", 2, True),
    ]
    assert {(row.sensor_id, row.measure, row.likely_fault) for row in faulty[2:]} == {
        ("Sensor1", "humidity", "frozen_value"),
        ("Sensor2", "humidity", "drift"),
        ("Sensor5", None, "dropouts"),
    }

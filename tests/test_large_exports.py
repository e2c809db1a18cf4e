"""Tests that large exports are compressed and match the uncompressed output. All readings are synthetic."""

import gzip
import json
from collections import Counter
from datetime import timedelta

from furrow.limits import MAX_GROUP_ROWS, MAX_PLAIN_EXPORT_ROWS, MAX_TASK_ROWS
from furrow.plans.exchange import export_farm_readings
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.fleets import START, document, make_listing, write_fleet


def test_large_export_writes_compressed_files_of_bounded_size(
    spark, awkward_data, tmp_path, configure
):
    def get_sorted_lines(contents_by_file: dict) -> list[tuple]:
        return sorted(
            (file.parent.name, line)
            for file, text in contents_by_file.items()
            for line in text.splitlines()
        )

    manifest_df = export_farm_readings(spark, awkward_data, str(tmp_path / "small"))
    configure({MAX_PLAIN_EXPORT_ROWS.key: 100, MAX_TASK_ROWS.key: 200})
    assert_same_rows(
        export_farm_readings(spark, awkward_data, str(tmp_path / "large")), manifest_df
    )

    plain_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("small/farm_readings/*/*.json")
    }
    gzip_files = {
        file: gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("large/farm_readings/*/*.json.gz")
    }
    assert get_sorted_lines(gzip_files) == get_sorted_lines(plain_files)
    assert max(len(text.splitlines()) for text in gzip_files.values()) == 200
    assert 5 * sum(file.stat().st_size for file in gzip_files) < sum(
        map(len, plain_files.values())
    )


def test_export_bounds_rows_per_task_and_splits_only_skewed_farm(
    spark, tmp_path, configure
):
    farms = [(zone, document({zone: [make_listing(zone)]})) for zone in range(101)]
    uniform_rows = [
        (f"Sensor{n % 200}", START + timedelta(minutes=n), 400.0, 1 + n % 100)
        for n in range(2000)
    ]
    duplicate_rows = [("Sensor999", START, 400.0, 0)] * 200
    skewed_rows = [
        ("Sensor999", START + timedelta(seconds=n), 400.0, 0) for n in range(1800)
    ]
    data_dir = write_fleet(
        tmp_path,
        zone_registry=farms,
        co2_history=uniform_rows + duplicate_rows + skewed_rows,
    )
    configure({MAX_TASK_ROWS.key: 200, MAX_GROUP_ROWS.key: 200})
    assert_matches_sql(
        export_farm_readings(spark, data_dir, str(tmp_path / "out")),
        export_farm_readings,
        data_dir,
    )

    lines_by_task = Counter()
    files_by_farm = Counter()
    for file in tmp_path.glob("out/farm_readings/*/*.json"):
        lines_by_task[file.name.split("-")[1]] += len(file.read_text().splitlines())
        files_by_farm[file.parent.name] += 1
    assert max(lines_by_task.values()) <= 500
    assert [farm for farm, file_count in files_by_farm.items() if file_count > 1] == [
        "farm=0"
    ]

    [file] = tmp_path.glob("out/farm_readings/farm=1/*.json")
    sensor_ids = [
        json.loads(line)["sensor_id"] for line in file.read_text().splitlines()
    ]
    assert sensor_ids == ["Sensor0"] * 10 + ["Sensor100"] * 10

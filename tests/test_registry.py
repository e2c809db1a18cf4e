"""Tests for loading the registry from JSON files. Documents are synthetic, and some are intentionally malformed."""

import json

from furrow.operators.zones import zone_lookup
from furrow.plans.exchange import import_registry
from furrow.sources.registry import (
    extract_listings,
    load_listings,
    parse_documents,
    read_documents,
)
from furrow.streaming.live_registry import LiveRegistry
from tests.comparing import assert_same_rows, collect_rows
from tests.fleets import document, make_listing


def test_flattens_directory_of_multiline_json_files(spark, tmp_path):
    (tmp_path / "north.json").write_text(
        document({1: [make_listing(1, 40, -3), None], 2: [], 3: None})
    )
    (tmp_path / "south.json").write_text(
        document({4: [{"nombre": " sensor2", "extra": [1]}]})
    )
    (tmp_path / "cut_off.json").write_text(document({5: [make_listing(5)]})[:-1])
    assert_same_rows(
        extract_listings(read_documents(spark, str(tmp_path))),
        [
            (1, "Zone 1", 1, "Sensor1", 40.0, -3.0, "CO2"),
            (1, "Zone 1", None, None, None, None, None),
            (4, "Zone 4", None, " sensor2", None, None, None),
        ],
    )


def test_parser_accepts_only_a_single_complete_json_object(spark):
    valid = document({1: [make_listing(1)]})
    invalid = [
        None,
        "",
        "null",
        "7",
        f"[{valid}]",
        valid + valid,
        f"{valid},{valid}",
        valid + "x",
        valid.replace('"', "'"),
    ]
    texts = [valid, f"\n {valid}\n", "{}", *invalid]
    parsed = parse_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, json_text string")
    )
    assert_same_rows(
        parsed.filter("document IS NOT NULL").select("doc_id"), [(0,), (1,), (2,)]
    )


def test_byte_order_mark_or_type_mismatch_does_not_drop_sensors(
    spark, tmp_path, caplog
):
    (tmp_path / "marked.json").write_text(
        "\N{BYTE ORDER MARK}" * 2 + document({1: [make_listing(1)]}), encoding="utf-8"
    )
    (tmp_path / "quoted.json").write_text(document({"3": [make_listing(2, "north")]}))
    (tmp_path / "key twice.json").write_text(
        document({4: [make_listing(3)]}).replace('"id": 4', '"id": 0, "id": 4')
    )
    (tmp_path / "empty.json").touch()
    listings = load_listings(spark, str(tmp_path)).select(
        "sensor_id", "zone_code", "latitude"
    )
    assert_same_rows(
        listings, [("Sensor1", 1, 40.0), ("Sensor2", 3, None), ("Sensor3", 4, 40.0)]
    )
    assert "empty.json" in caplog.text


def test_import_counts_type_mismatches_and_reports_unreadable_files(spark, tmp_path):
    sensors = [
        7,
        {"id": "013", "nombre": 5, "latitud": "1.5", "longitud": 2, "tipo": None},
    ]
    sensors += [
        {"id": code} for code in (1.0, "-1", " 1", True, 2**63, str(2**63), 2**63 - 1)
    ]
    zones = [
        '{"sensores": [{}]}',
        {"sensores": {"id": 1}},
        {"id": "3", "nombre": ["x"], "sensores": sensors},
    ]
    (input_dir := tmp_path / "uploads").mkdir()
    for name, text in {
        "farm": json.dumps({"zonas": zones}),
        "no list": '{"zonas": 1}',
        "cut": '{"zonas": [',
    }.items():
        (input_dir / name).write_text(text)

    listings = import_registry(spark, str(input_dir), str(tmp_path))
    assert_same_rows(
        listings.select(
            "zone_no", "zone_code", "zone_name", "sensor_id", "latitude"
        ).distinct(),
        [(3, 3, *[None] * 3)],
    )
    expected = [
        (1, None, None, 2),
        (2, 13, 2.0, 5),
        *((n, None, None, 3) for n in range(3, 9)),
        (9, 2**63 - 1, None, 2),
    ]
    assert_same_rows(
        listings.select("listing_no", "sensor_code", "longitude", "mistyped_fields"),
        expected,
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "unreadable_registry_files"))
    ) == [((input_dir / "cut").as_uri(),)]


def test_zone_lookup_returns_one_row_per_listing_and_keeps_unmatched_readings(
    spark, tmp_path
):
    path = tmp_path / "farm.json"
    path.write_text(
        document({1: [make_listing(1), make_listing(2)], 2: [make_listing(2)]})
    )
    readings = spark.createDataFrame(
        [("Sensor1",), ("Sensor2",), ("Sensor3",)], "sensor_id string"
    )
    enriched = zone_lookup(extract_listings(read_documents(spark, str(path)))).attach(
        readings
    )
    expected = [("Sensor1", 1), ("Sensor2", 1), ("Sensor2", 2), ("Sensor3", None)]
    assert_same_rows(enriched.select("sensor_id", "zone_code"), expected)


def test_live_registry_reloads_changes_and_keeps_last_valid_version_of_corrupt_files(
    spark, tmp_path
):
    registry_dir = tmp_path / "registry"
    registry_dir.mkdir()
    registry = LiveRegistry(spark, str(registry_dir), str(tmp_path / "versions"))

    def get_snapshot() -> tuple[int, dict]:
        version, zones = registry.current()
        return version, dict(collect_rows(zones.rows.select("sensor_id", "zone_code")))

    (registry_dir / "north.json").write_text(document({1: [make_listing(1)]}))
    assert get_snapshot() == get_snapshot() == (0, {"Sensor1": 1})

    (registry_dir / "north.json").write_text(document({22: [make_listing(1)]}))
    (registry_dir / "south.json").write_text(document({3: [make_listing(2)]}))
    assert get_snapshot() == (1, {"Sensor1": 22, "Sensor2": 3})

    (registry_dir / "north.json").write_text(document({4: [make_listing(1)]})[:40])
    (registry_dir / "south.json").unlink()
    assert get_snapshot() == (2, {"Sensor1": 22})

    (registry_dir / "north.json").write_text("")
    assert get_snapshot() == (3, {"Sensor1": 22})

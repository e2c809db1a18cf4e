"""File import and export jobs: ingest registry files and export each farm's readings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import FAMILIES, MEASURE_NAMES
from furrow.functions.numeric import is_finite
from furrow.limits import MAX_PLAIN_EXPORT_ROWS, MAX_TASK_ROWS
from furrow.operators.joins import Lookup
from furrow.operators.skew import repartition_with_salting
from furrow.sources.files import materialize, create_scratch_dir, table_path
from furrow.sources.registry import (
    explode_numbered_listings,
    parse_documents,
    read_documents,
)
from furrow.sources.tables import read_all_history, registry_path, write_table

logger = logging.getLogger(__name__)

# Partition value for readings that do not belong to any farm.
UNOWNED_PARTITION = "unowned"

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": False,
}


def import_registry(spark: SparkSession, input_dir: str, base: str) -> DataFrame:
    """Import listings from hand-edited registry files, each with its source ``file``, and return the written table.

    A byte order mark or a mistyped field does not cause a listing to be dropped. Files that are not
    well-formed JSON objects are recorded in the ``unreadable_registry_files`` table, and a warning is logged.
    """
    parsed = materialize(
        parse_documents(read_documents(spark, input_dir), audit=True).drop("json_text")
    )
    report_path = table_path(base, "unreadable_registry_files")
    if unreadable_count := write_table(
        parsed.filter("document IS NULL").selectExpr("doc_id AS file"), report_path
    ).count():
        logger.warning(
            "unreadable registry files: %s; they are named in %s",
            unreadable_count,
            report_path,
        )
    listings = explode_numbered_listings(parsed).withColumnRenamed("doc_id", "file")
    return write_table(listings, table_path(base, "registry_listings"))


def export_farm_readings(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Export stored readings as JSON Lines partitioned by farm, and return a manifest built from the written files.

    Each registry document is one farm, written to ``farm=<doc_id>``. A reading is exported to every
    farm that lists a sensor in its zone, or to ``farm=unowned`` if there is none. All records have the
    same fields. NaN and infinities are written as strings, and timestamps have microsecond precision.

    Exports of more than ``MAX_PLAIN_EXPORT_ROWS`` readings write the same records to ``.json.gz`` files.
    """
    base = base or create_scratch_dir(spark)
    listings = explode_numbered_listings(
        parse_documents(read_documents(spark, registry_path(data_dir)))
    )
    farm_lookup = Lookup(
        listings.select("zone_code", "doc_id").dropna().distinct(), "zone_code"
    ).stored()
    history = read_all_history(spark, data_dir)
    records = farm_lookup.attach(history).selectExpr(
        *history.columns, f"coalesce(string(doc_id), '{UNOWNED_PARTITION}') AS farm"
    )
    output_dir = table_path(base, "farm_readings")
    # Records from one sensor share most field values, so sorting by sensor greatly improves compression.
    sorted_records = repartition_with_salting(
        records, "farm", "sensor_id", "event_time"
    ).sortWithinPartitions("farm", "topic", "sensor_id")
    writer = sorted_records.write.options(**_LOSSLESS_JSON_OPTIONS).partitionBy("farm")
    if history.count() > MAX_PLAIN_EXPORT_ROWS.of(spark):
        # Gzip is not splittable, so write multiple files for large farms.
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=MAX_TASK_ROWS.of(spark)
        )
    writer.json(output_dir)

    exported = (
        spark.read.schema(records.schema)
        .options(**_LOSSLESS_JSON_OPTIONS)
        .json(output_dir, mode="FAILFAST")
    )
    manifest = exported.groupBy(
        F.expr("try_cast(farm AS bigint) AS doc_id"), "topic"
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT sensor_id) AS sensors"),
        F.expr("min(event_time) AS first_time"),
        F.expr("max(event_time) AS last_time"),
        sum(map(F.count_if, _missing_measure_conditions())).alias("null_values"),
        sum(F.count_if(~is_finite(name)) for name in MEASURE_NAMES).alias(
            "nonfinite_values"
        ),
    )
    return write_table(manifest, table_path(base, "farm_readings_manifest"))


def _missing_measure_conditions() -> list[Column]:
    return [
        (F.col("topic") == family.topic) & F.isnull(name)
        for family in FAMILIES
        for name in family.measure_names
    ]

"""Read and parse the zone registry: nested JSON documents, usually one per farm."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from furrow.sources.files import materialize
from furrow.sources.tables import registry_path

logger = logging.getLogger(__name__)

# Registry document schema: zones with nested sensors. Each JSON field maps to (Spark type, output column).
_ZONE_FIELDS = {"id": ("bigint", "zone_code"), "nombre": ("string", "zone_name")}
_SENSOR_FIELDS = {
    "id": ("bigint", "sensor_code"),
    "nombre": ("string", "sensor_id"),
    "latitud": ("double", "latitude"),
    "longitud": ("double", "longitude"),
    "tipo": ("string", "sensor_type"),
}

# The JSON types accepted for each Spark type, as reported by ``schema_of_variant``.
_JSON_TYPE_PATTERNS = {
    "bigint": "BIGINT",
    "string": "STRING",
    "double": "BIGINT|DECIMAL|DOUBLE",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry as one row per document, with ``doc_id`` and ``json_text``.

    ``path`` is a Parquet table of documents if it ends in ``.parquet``. Otherwise it is a JSON file or a
    directory tree of JSON files; ``doc_id`` is then the file path, and leading byte order marks are stripped.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema("doc_id bigint, json_text string").parquet(path)
    json_text = F.ltrim(F.make_valid_utf8("value"), F.lit("\N{BYTE ORDER MARK}")).alias(
        "json_text"
    )
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return _list_input_files(files).join(
        files.select(F.input_file_name().alias("doc_id"), json_text), "doc_id", "left"
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file paths of ``df`` without transferring them out of the JVM.

    This includes empty files, which the scan skips but which count as unreadable documents.
    """
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("doc_id")


def parse_documents(documents: DataFrame, audit: bool = False) -> DataFrame:
    """Parse ``json_text`` into ``document``, which is null unless the text is a single well-formed JSON object.

    Fields of the wrong type become null, except that ids given as digit strings are cast to numbers.
    With ``audit``, ``mistyped`` counts the type mismatches in each zone and sensor; otherwise it is null.
    Elements that are not objects and array fields that are not arrays are treated as null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed inside
    a wrapper object whose final sentinel field is reached only if nothing follows the document.
    """
    wrapped_json = F.concat(
        F.lit('{"items": ['), "json_text", F.lit('], "reached_end": true}')
    )
    wrapper = F.coalesce(
        F.try_parse_json(wrapped_json), _deduplicate_json_keys(wrapped_json)
    )
    is_well_formed = (
        "try_variant_get(frame, '$.reached_end', 'boolean') AND try_variant_get(frame, '$.items[1]') IS NULL"
        " AND try_variant_get(frame, '$.items[0]', 'map<string, variant>') IS NOT NULL"
        " AND try_variant_get(frame, '$.damage', 'string') IS NULL"
    )
    sensors_sql = _variant_array_sql(
        "zone", "sensores", "sensor", _SENSOR_FIELDS, audit
    )
    zones_sql = _variant_array_sql(
        "frame",
        "items[0].zonas",
        "zone",
        _ZONE_FIELDS,
        audit,
        f"{sensors_sql} AS sensores",
    )
    document = F.expr(f"if({is_well_formed}, struct({zones_sql} AS zonas), NULL)")
    return (
        documents.withColumn("frame", wrapper)
        .withColumn("document", document)
        .drop("frame")
    )


def _deduplicate_json_keys(wrapped_json: Column) -> Column:
    """Parse JSON into a variant via ``from_json``, which keeps the last value of a duplicate key.

    Variants cannot hold duplicate keys, so such text cannot be parsed into one directly.
    """

    def array_ddl(fields: dict[str, tuple[str, str]], *extra: str) -> str:
        return f"array<struct<{', '.join([*(f'{key}: {dtype}' for key, (dtype, _) in fields.items()), *extra])}>>"

    items_ddl = array_ddl(
        {},
        "zonas: " + array_ddl(_ZONE_FIELDS, "sensores: " + array_ddl(_SENSOR_FIELDS)),
    )
    parsed = F.from_json(
        wrapped_json,
        f"items {items_ddl}, reached_end boolean, damage string",
        _STRICT_JSON_OPTIONS,
    )
    return F.to_variant_object(parsed)


def _variant_array_sql(
    parent: str,
    path: str,
    element: str,
    fields: dict[str, tuple[str, str]],
    audit: bool,
    *extra: str,
) -> str:
    """Build SQL that extracts the array at ``path`` in the variant ``parent`` as an array of typed structs."""
    field_exprs, mismatch_exprs = [], []
    for key, (dtype, _) in fields.items():
        actual_type = f"schema_of_variant(try_variant_get({element}, '$.{key}'))"
        is_valid = f"{actual_type} RLIKE '^({_JSON_TYPE_PATTERNS[dtype]})'"
        if dtype == "bigint":
            is_valid += rf" OR try_variant_get({element}, '$.{key}', 'string') RLIKE r'\A[0-9]+\z' AND {actual_type} = 'STRING'"
        field_exprs.append(
            f"if({is_valid}, try_variant_get({element}, '$.{key}', '{dtype}'), NULL) AS {key}"
        )
        mismatch_exprs.append(
            f"if({actual_type} NOT RLIKE '^(VOID|{_JSON_TYPE_PATTERNS[dtype]})', 1, 0)"
        )
    mismatch_count = " + ".join(mismatch_exprs) if audit else "int(NULL)"
    struct_args = ", ".join([*field_exprs, f"{mismatch_count} AS mistyped", *extra])
    return f"transform(try_variant_get({parent}, '$.{path}', 'array<variant>'), {element} -> struct({struct_args}))"


def explode_numbered_listings(parsed: DataFrame) -> DataFrame:
    """Explode parsed documents into listings with ``doc_id``, 1-based positions and a ``mistyped_fields`` count."""
    # The outer explode prevents Spark from inferring a filter that would parse each document again.
    zones = parsed.select(
        "doc_id", F.posexplode_outer("document.zonas").alias("zone_no", "zone")
    )
    return zones.select(
        "*", F.posexplode("zone.sensores").alias("listing_no", "sensor")
    ).selectExpr(
        "doc_id",
        "zone_no + 1 AS zone_no",
        "listing_no + 1 AS listing_no",
        *(f"zone.{key} AS {name}" for key, (_, name) in _ZONE_FIELDS.items()),
        *(f"sensor.{key} AS {name}" for key, (_, name) in _SENSOR_FIELDS.items()),
        "zone.mistyped + sensor.mistyped AS mistyped_fields",
    )


def extract_listings(documents: DataFrame) -> DataFrame:
    """Return one row (a listing) per sensor entry in each readable document."""
    return _explode_listings(parse_documents(documents))


def load_listings(spark: SparkSession, path: str) -> DataFrame:
    """Parse the registry at ``path`` once and materialize its listings. Unreadable documents are logged."""
    parsed = parse_documents(read_documents(spark, path))
    observation = Observation()
    unreadable_id = F.when(F.isnull("document"), F.col("doc_id"))
    listings = materialize(
        _explode_listings(
            parsed.observe(observation, F.count(unreadable_id), F.min(unreadable_id))
        )
    )
    unreadable_count, example_id = observation.get.values()
    if unreadable_count:
        logger.warning(
            "unreadable registry documents: %s, such as %s",
            unreadable_count,
            example_id,
        )
    return listings


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings from the registry table in ``data_dir``."""
    return extract_listings(read_documents(spark, registry_path(data_dir)))


def _explode_listings(parsed: DataFrame) -> DataFrame:
    return explode_numbered_listings(parsed).drop(
        "doc_id", "zone_no", "listing_no", "mistyped_fields"
    )

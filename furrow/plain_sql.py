"""Reference implementations of the jobs as plain DuckDB SQL.

The queries favour simplicity over scalability, which makes them an independent check
of the Spark jobs. Each is stored in the ``sql`` directory next to its job and expects
the input tables as views with the same names. Timestamps are returned as naive UTC.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# Shared CTEs, each listed after its dependencies.
_SHARED_SQL_FILES = (
    "sources/sql/all_messages.sql",
    "sources/sql/registry_documents.sql",
    "sources/sql/registry_listings.sql",
    "sources/sql/stored_air.sql",
    "sources/sql/stored_co2.sql",
    "sources/sql/stored_soil.sql",
    "sources/sql/stored_readings.sql",
    "operators/sql/parsed_fields.sql",
    "operators/sql/checked_messages.sql",
    "operators/sql/accepted_readings.sql",
    "operators/sql/zoned_readings.sql",
    "operators/sql/encoded_readings.sql",
    "operators/sql/temperature_points.sql",
    "operators/sql/soil_points.sql",
    "operators/sql/placed_listings.sql",
    "streaming/sql/timely_readings.sql",
)


def sql_for(job: Callable) -> str | None:
    """Return a job's self-contained reference query, or None if the job has no unique expected result."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_relations(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs that ``query`` depends on."""
    ctes: list[str] = []
    for path in map(_PACKAGE_DIR.joinpath, reversed(_SHARED_SQL_FILES)):
        if re.search(rf"\b{path.stem}\b", "".join([query, *ctes])):
            ctes.insert(0, f"{path.stem} AS (\n{path.read_text(encoding='utf-8')})")
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"

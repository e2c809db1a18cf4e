"""Synthetic test data and naive reference implementations for computing expected operator results."""

import re
from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.comparing import get_query_plan

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "KEPT",
    "fields",
    "row",
    "plan",
    "digest",
    "node",
    "size",
    "copies",
    "id",
    "a.b",
    "odd`name",
)


def generate_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with an extra column per conflicting name, each holding its own name."""
    extra_schema = ", ".join(
        f"`{name.replace('`', '``')}` string" for name in CONFLICTING_COLUMN_NAMES
    )
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows], f"{schema}, {extra_schema}"
    )


def brute_force_connected_components(
    items: Sequence, has_edge: Callable
) -> tuple[list[int], list[int]]:
    """Compare all pairs and return each item's degree and the smallest index in its connected component."""
    degrees, labels = [0] * len(items), list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if has_edge(items[i], items[j]):
            degrees[i] += 1
            degrees[j] += 1
            if labels[i] != labels[j]:
                merged = {labels[i], labels[j]}
                labels = [min(merged) if label in merged else label for label in labels]
    return degrees, labels


def is_jvm_only(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|Arrow", get_query_plan(df).partition("\n\n")[0])

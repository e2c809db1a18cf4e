"""Small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Returns null for null."""
    return F.abs(value) < float("inf")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that Spark cannot inline it into each downstream expression."""
    return F.explode(F.array(value))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null bounds are ignored."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))

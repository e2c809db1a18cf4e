"""Compare each sensor with its peers: sensors that report the same measure in the same zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import join_aggregates
from furrow.operators.ranking import exact_median

# With fewer sensors, the median cannot identify which one is the outlier.
MIN_PEERS = 3


def compute_peer_drift(
    hourly_means: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Compute each sensor's drift relative to its group's hourly median.

    ``hourly_means`` must have one row per group, ``sensor_id`` and ``hour``. Returns the
    number of ``hours`` compared, ``mean_deviation`` and ``drift_per_day`` per group and sensor.
    """
    hourly_keys = [*group_cols, "hour"]
    medians = exact_median(hourly_means, hourly_keys, value_col).filter(
        f"size >= {MIN_PEERS}"
    )
    return (
        join_aggregates(hourly_means, medians, hourly_keys)
        .withColumn(
            "deviation", F.expr(f"{value_col} - (lower_median + upper_median) / 2")
        )
        .groupBy(*group_cols, "sensor_id")
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("avg(deviation) AS mean_deviation"),
            F.expr("24 * regr_slope(deviation, hour) AS drift_per_day"),
        )
    )

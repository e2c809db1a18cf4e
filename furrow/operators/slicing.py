"""Split a hot key's time series into slices that can be processed in parallel."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.clock import period_index
from furrow.operators.skew import repartition_by_keys


@dataclass(frozen=True)
class TimeSlicing:
    """Time slices that start at every ``period`` and at each microsecond offset in ``cuts`` within it.

    ``tasks`` is the number of partitions to distribute the slices over, or None to let Spark choose.
    """

    period: int
    cuts: tuple[float, ...] = ()
    tasks: int | None = None

    @property
    def per_period(self) -> int:
        return len(self.cuts) + 1

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the ID of the slice containing ``event_time``. Adjacent slices have consecutive IDs."""
        first_slice = period_index("event_time", self.period) * self.per_period
        if not self.cuts:
            return df.withColumn("_slice", first_slice)
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_phase",
            outputCol="_piece",
        )
        bucketed = bucketizer.transform(df.withColumn("_phase", _phase(self.period)))
        return bucketed.withColumn(
            "_slice", first_slice + F.col("_piece").cast("bigint")
        ).drop("_phase", "_piece")

    def deal(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition ``df`` for windows over ``partition_cols``, if ``tasks`` is set."""
        return repartition_by_keys(df, self.tasks, *partition_cols)


def quantile_boundaries(period: int, num_partitions: int) -> Column:
    """Build an aggregate for ``TimeSlicing.cuts``: quantiles of the offset within the period, so even bursts are split.

    Finer slices add rows to the cross-slice merge, so their number grows only with the
    square root of the partition count: 12 per period for 8 partitions, 400 for 10,000.
    """
    num_slices = math.ceil(4 * math.sqrt(num_partitions))
    return F.array_distinct(
        F.percentile_approx(
            _phase(period),
            [n / num_slices for n in range(1, num_slices)],
            10 * num_slices,
        )
    )


def _phase(period: int) -> Column:
    return F.expr(f"double(pmod(unix_micros(event_time), {period}))")

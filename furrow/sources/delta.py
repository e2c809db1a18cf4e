"""Delta Lake upserts. The session needs the Delta package and SQL extension."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.files import checkpoint_path


def build_merge_statement(
    target: str,
    source: str,
    keys: Sequence[str],
    date_column: str,
    dates: Sequence[str],
) -> str:
    """Build a ``MERGE`` that updates or inserts whole rows. Listing the dates enables partition pruning."""
    key_condition = " AND ".join(f"stored.{key} = incoming.{key}" for key in keys)
    date_literals = ", ".join(f"DATE '{date}'" for date in dates)
    return f"""
        MERGE INTO {target} AS stored USING {source} AS incoming
        ON {key_condition} AND stored.{date_column} IN ({date_literals})
        WHEN MATCHED THEN UPDATE SET *
        WHEN NOT MATCHED THEN INSERT *
    """


class DeltaUpsertTable:
    """The Delta Lake counterpart of ``UpsertTable``. It rewrites only the files that contain updated keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.name = f"delta.`{path}`"
        self.date_column = date_column
        self.keys = list(keys)
        self.checkpoint = checkpoint_path(path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING delta PARTITIONED BY ({date_column})"
        )

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless it already has rows."""
        if self.read().isEmpty():
            df.writeTo(self.name).append()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
        touching: DataFrame,
    ) -> None:
        """Upsert ``df`` into the table.

        A retried batch is merged again, so ``merge_fn`` must be idempotent: it must select rows, not sum them.
        """
        dates = [
            str(date)
            for (date,) in touching.select(self.date_column)
            .dropna()
            .distinct()
            .collect()
        ]
        if dates:
            spark = df.sparkSession
            existing = spark.table(self.name).filter(
                F.col(self.date_column).isin(dates)
            )
            merged = merge_fn(df.unionByName(existing.join(df, self.keys, "left_semi")))
            spark.sql(
                build_merge_statement(
                    self.name, "{winners}", self.keys, self.date_column, dates
                ),
                winners=merged,
            )

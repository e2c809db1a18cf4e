"""Size thresholds that control how jobs partition their work. Each is a session config, and none drops rows."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables up to this size are broadcast; larger ones use a salted shuffle join.
MAX_BROADCAST_BYTES = ConfigLimit("spark.furrow.maxBroadcastBytes", 64 << 20)

# Groups with up to this many rows may be processed in one task; larger ones are split or pruned first.
MAX_GROUP_ROWS = ConfigLimit("spark.furrow.maxGroupRows", 50_000)

# Target rows per task for sorts and windows. Larger inputs get more tasks, even if few shuffle partitions are set.
MAX_TASK_ROWS = ConfigLimit("spark.furrow.maxTaskRows", 500_000)

# Approximate input limit per micro-batch for file streams; any remaining backlog is deferred to later batches.
MAX_BATCH_BYTES = ConfigLimit("spark.furrow.maxBatchBytes", 16 << 30)

# Upserts compact files below this size with the new rows; for larger files, only the affected rows are shuffled.
SMALL_FILE_BYTES = ConfigLimit("spark.furrow.smallFileBytes", 128 << 10)

# Exports of up to this many readings (about 300 bytes each) are plain text; larger ones are compressed.
MAX_PLAIN_EXPORT_ROWS = ConfigLimit("spark.furrow.maxPlainExportRows", 1_000_000)

"""SparkSession setup tuned for these jobs. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch runs more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query clones the session, and artifact isolation would make it recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# A large fleet's streaming state does not fit in the executor heaps. ``spark-submit --conf`` overrides these defaults.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_SETTINGS = {
    # On a local filesystem, the default checkpoint manager spawns a process for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Short tasks sharing one large heap would be dominated by allocating and garbage collecting 64 MB pages.
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
    # Listing a local directory on the driver is faster than launching a task to list it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # File-open overhead dominates for small tables with many partitions, so spread it across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}

_REJECT_CORE_SETTINGS = "spark.sql.legacy.setCommandRejectsSparkCoreConfs"


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the master set by ``spark-submit``, or in local mode if ``local_cores`` is given."""
    builder = SparkSession.builder.appName("furrow").config(map=_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if local_cores:
        # Hadoop spawns a process for every local file it creates, and writing checksum files doubles that cost.
        filesystem_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        filesystem_class.getLocal(spark._jsc.hadoopConfiguration()).setWriteChecksum(
            False
        )
    else:
        submit_conf = spark.sparkContext.getConf()
        for key, default in CLUSTER_DEFAULTS.items():
            spark.conf.set(key, submit_conf.get(key, default))
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone ``spark`` and apply additional settings without affecting the original session."""
    new_session = spark.newSession()
    # A builder can add core configs (e.g. the shared directory) to a running session, which ``conf.set`` would reject.
    new_session.conf.set(_REJECT_CORE_SETTINGS, "false")
    inherited_conf = new_session.conf.getAll
    for key, value in (
        spark.conf.getAll | dict(settings) | {_REJECT_CORE_SETTINGS: "false"}
    ).items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session

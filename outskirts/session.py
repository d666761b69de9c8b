"""SparkSession builders with recommended settings. The jobs also run on any other session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Deduplication state and exact counts exceed the executor heap on long streams. Streaming jobs apply these if unset.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Use a throughput-oriented GC for batch workloads, and reserve space for the code generated by many short queries.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -Xms2g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def create_cluster_session(app_name: str = "outskirts") -> SparkSession:
    """Create a session whose master, resources and shared directory are configured by ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with minimal logging for tests and experiments."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("outskirts")
    spark = builder.config(map=SPARK_CONF | local_conf | (settings or {})).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark

"""SparkSession setup tuned for these jobs. The settings do not affect results."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings that only take effect at startup. The jobs run many short stages, so these reduce per-stage overhead.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# SQL defaults, applied only if not already set by the cluster or the caller.
DEFAULT_SQL_CONFIG = {
    # Prefer a shuffled hash join to a sort-merge join when one side's partitions are small enough at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Shuffled cells and points are small but expensive to process, so coalesce partitions less aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Rendering the full plan on every AQE update takes longer than many of the stages themselves.
    "spark.sql.ui.explainMode": "simple",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no remote executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_config(spark: SparkSession, defaults: dict[str, str]) -> None:
    """Apply each SQL default that the cluster or the caller has not already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_session(
    app_name: str = "outskirts",
    master: str | None = None,
    extra_config: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the launcher's setting is used."""
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**STARTUP_CONFIG, **(extra_config or {})}.items()))
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    defaults = dict(DEFAULT_SQL_CONFIG)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults["spark.sql.files.openCostInBytes"] = "128k"
    apply_default_config(spark, defaults)
    return spark

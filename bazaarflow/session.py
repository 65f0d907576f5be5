"""Session settings and the shared locations the pipeline writes to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every pipeline session should carry.  AQE re-plans joins and coalesces
# shuffle partitions from runtime sizes and splits skewed join partitions (one bulk
# buyer places a large share of all orders).  UTC keeps dates and arrival days stable.
# The web UI stays off for batch runs; pass {"spark.ui.enabled": "true"} to watch a job.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "bazaarflow", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder: where pipeline namespaces are stored by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: ``spark.checkpoint.dir`` when the cluster sets it,
    else a ``_checkpoints`` folder inside the warehouse (never a machine-local temp dir)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return warehouse_root(spark) + "/_checkpoints"


def settle(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that it is computed once and
    survives lost executors.  Spark deletes the files when the result is dropped."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern``, on whatever file system it names.

    Asking first is cheaper than a read that fails, and keeps stack traces out of the log."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return found is not None and len(found) > 0

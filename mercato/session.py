"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one row per order in the live revenue aggregate) lives in
    # RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "mercato", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports assume.

    Reports compare zone-less timestamps and truncate them to months, so the
    session time zone is pinned to UTC. The number of shuffle partitions is
    Spark's own setting unless ``shuffle_partitions`` gives one.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster for checkpoints and job outputs.

    It is the configured ``spark.checkpoint.dir``, so a restarted application
    finds what an earlier one wrote. Where that is unset it is a folder below
    ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables a job writes for itself."""
    return "/".join([shared_dir(spark).rstrip("/"), *parts])


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, so that a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

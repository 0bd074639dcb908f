"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from the
# sizes measured at run time: a side under the broadcast threshold is
# broadcast, a larger one is sort-merge joined, and skewed partitions of a
# sort-merge join are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Settings for large inputs (tens to hundreds of TB on hundreds of
# executors). Shuffles start wide enough that no reducer holds more than a
# few hundred MB even for the largest join (the item facts), and adaptive
# execution coalesces them back to ~256 MB partitions; skew splitting kicks
# in for partitions over 5x the median and 512 MB. Scans read 256 MB splits.
# Tables up to 64 MB (sellers, products, zip centroids, the translation
# lookup) are broadcast once measured; nothing larger is.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "marketlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
    cluster: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``cluster`` adds ``CLUSTER_CONF``, sized for very large inputs; explicit
    ``shuffle_partitions`` and ``conf`` entries win over both profiles.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if cluster:
        settings.update(CLUSTER_CONF)
    settings["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, choosing one if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used
    as is. Only a local-mode session without the setting gets a fresh folder
    on the local disk, which is then registered with the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that checkpoint or stage tables"
        )
    local = tempfile.mkdtemp(prefix="marketlens-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_root(spark: SparkSession) -> str:
    """Folder for staged and published tables when the caller names none.

    ``spark.marketlens.store`` wins; otherwise a ``marketlens-store`` folder
    under the checkpoint folder, which is shared storage on a cluster.
    """
    store = spark.conf.get("spark.marketlens.store", None)
    if store:
        return store.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/marketlens-store"

"""Session settings and the shared work folder.

The jobs need a folder that every executor can reach (a distributed file
system on a cluster) for stored tables, stream checkpoints and lineage cuts.
It is the folder the cluster names in ``spark.checkpoint.dir``; the jobs read
it from the session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse relies on: ANSI arithmetic so decimal overflow fails
# instead of producing NULL, UTC wall clock for the time-zone-free timestamps,
# and adaptive execution so shuffle sizes, join strategies and skewed
# partitions are decided from runtime statistics.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for command-line use and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName("tillroll")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: the jobs must not guess a location
    that only one machine can see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty sub-folder of the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/tillroll/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, but the result is scanned as
    Parquet, so a plan that uses it in several branches can share one
    shuffle of whatever it joins (a checkpoint's scan does not take part in
    exchange reuse).
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_folder(spark: SparkSession, location: str) -> bool:
    """Delete a folder through the cluster's file system; callers pass only folders they made.

    Returns False (and leaves the folder) where the session has no JVM
    gateway to the file system, as with Spark Connect.
    """
    try:
        context = spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        return True
    except Exception:
        return False

"""Session helpers: configuration and shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark settings the jobs are written for. AQE re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions; the session time
# zone is pinned so month arithmetic on timestamps never depends on the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "panelcast", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


_CONFIGURED: set[int] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session (once)."""
    if id(spark) in _CONFIGURED:
        return spark
    _CONFIGURED.add(id(spark))
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass
    ship_package(spark)
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per session.

    The grouped pandas jobs (model fitting, forecasting) run Python on the
    workers, which must import this package even when the session was started
    from another directory.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    _SHIPPED.add(id(sc))
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(pkg_dir):
        return
    import shutil
    import tempfile

    tmp = tempfile.mkdtemp(prefix="panelcast-zip-")
    archive = shutil.make_archive(os.path.join(tmp, "panelcast"), "zip", os.path.dirname(pkg_dir), "panelcast")
    sc.addPyFile(archive)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    it must be visible to every executor. Raises when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        if ctx_dir:
            path = ctx_dir
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for the jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_root(spark), *parts])


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name below the shared folder, for this run only."""
    return shared_path(spark, "panelcast-work", f"{prefix}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame reliably in the shared checkpoint folder.

    Used where a long plan is reused by several later stages; a reliable
    checkpoint survives the loss of executors, unlike a local one.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, prefix: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Like ``cut_lineage``, for large tables: later stages read only the columns
    they need, in compressed form.
    """
    path = fresh_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

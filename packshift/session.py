"""Spark session settings the job is designed for, and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()

# Settings the plans rely on. AQE re-plans joins from runtime sizes, coalesces
# small shuffle partitions and splits skewed ones; the runtime bloom filter
# prunes receipt lines by the receipts of the requested days before the join
# shuffles them. Session time is UTC and ANSI mode stays on, so decimal
# overflow fails instead of producing NULL.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Requests are delivered from tasks; a speculative copy would send twice.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "packshift", **conf: str) -> SparkSession:
    """Create or reuse a session with RECOMMENDED_CONF plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Job tables that must survive executor loss (outbox, ledger, stream state,
    lineage cuts) live below it. The setting is read from the session; there is
    no machine-local default.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def ensure_shared_dir(spark: SparkSession) -> str:
    """``spark.checkpoint.dir`` of the session; on a local master where it is
    unset, a new local folder is set first (clusters must name a shared one)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        folder = tempfile.mkdtemp(prefix="packshift-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return shared_dir(spark)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Python tasks that call package code (request delivery) need the package
    on every executor; like ``--py-files``, the package is zipped on the
    driver and handed to ``addPyFile``, which distributes it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="packshift-py-")) / "packshift.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for path in package.rglob("*.py"):
            zf.write(path, path.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(app)


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where a plan needs the same intermediate rows twice: both uses then
    scan the written files instead of evaluating the input twice, and the
    lineage is cut, so a lost executor does not recompute the input.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)

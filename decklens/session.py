"""Session settings, the shared storage folder and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.config import BROADCAST_MAX_ROWS

# Runtime SQL settings the jobs rely on. They are set on the caller's session when a job
# starts, so a job behaves the same whoever built the session.
RUNTIME_CONF = {
    # JSON deck bodies may repeat a key; the last value wins, as in common JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Rows reach Python in batches of this many bytes, so long texts don't fill an executor's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

STORE_CONF = "spark.decklens.store.dir"


def build_session(master: str = "local[*]", app_name: str = "decklens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session configured for the jobs of this package."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RUNTIME_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings, make sure a checkpoint folder is known and that Python
    tasks can import this package."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    checkpoint_dir(spark)
    ship_package(spark)
    return spark


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers (as ``--py-files`` would),
    once per application. Installations that already provide it on every executor can
    set ``spark.decklens.shipPackage=false``."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or spark.conf.get("spark.decklens.shipPackage", "true") == "false":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive_dir = tempfile.mkdtemp(prefix="decklens-pkg-")
    archive = shutil.make_archive(os.path.join(archive_dir, "decklens"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set, since lineage cuts and stored tables live there. Only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="decklens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    """Root folder of the stored tables: ``spark.decklens.store.dir``, else a folder
    beside the checkpoints."""
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    # The checkpoint dir of the context has a per-application suffix; keep tables above it.
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base.rstrip("/"), "decklens-store")


def dataset_store(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the stored tables derived from one folder of input tables. A URI names
    the same folder wherever the job runs; a path is completed from the working directory."""
    place = data_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", data_dir) else os.path.abspath(data_dir)
    key = hashlib.sha1(place.encode("utf-8")).hexdigest()[:16]
    return os.path.join(store_root(spark), key)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is the size check; a larger table is returned unmarked and joined with a
    shuffle, where adaptive execution splits skewed keys.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

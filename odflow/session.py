"""Session settings and shared folders.

Jobs never invent storage locations on a cluster: tables go under the
warehouse root and lineage cuts under ``spark.checkpoint.dir``, both read from
the session.
"""

from __future__ import annotations

import tempfile
import threading
from contextlib import contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.odflow.warehouse"
_CHARSETS = threading.RLock()   # one thread at a time changes the session's charset settings
# Parquet grows about tenfold in memory. Parts of these sizes are sorted and summed there, however large a table is.
SMALL_PARTS = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000"}
_PARTS = threading.Lock()
_IN_PARTS: dict = {}   # by session: how many steps want small parts now, and its own settings


def build_session(master: str = "local[*]", app_name: str = "odflow", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: adaptive execution with
    partition coalescing and skew-join splitting, UTC time and no web UI."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    v = spark.conf.get(key, None)
    if v:
        return v
    return spark.sparkContext.getConf().get(key, None)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    In local mode with no setting, a fresh folder is taken; on a cluster the
    setting is required, since a machine-local folder would not survive the loss
    of an executor.
    """
    d = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not d:
        if not is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        d = tempfile.mkdtemp(prefix="odflow-checkpoint-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the layer tables: ``spark.odflow.warehouse`` if set, else the
    session's ``spark.sql.warehouse.dir``, which must be shared storage on a cluster."""
    return _conf(spark, WAREHOUSE_CONF) or spark.conf.get("spark.sql.warehouse.dir")


@contextmanager
def legacy_charsets(spark: SparkSession):
    """Allow Java charsets such as EUC-KR in the ``decode`` and ``encode`` of DataFrames built inside, and make undecodable
    bytes come out as replacement characters rather than failing the task, so that scanners can
    quarantine them. Spark fixes both when a DataFrame is built; other queries keep the session's own settings."""
    names = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")
    with _CHARSETS:
        before = [spark.conf.get(n) for n in names]
        for n in names:
            spark.conf.set(n, "true")
        try:
            yield
        finally:
            for n, v in zip(names, before):
                spark.conf.set(n, v)


@contextmanager
def small_parts(spark: SparkSession):
    """Jobs that run inside read and shuffle their rows in small parts, so that large inputs do not spill to disk.

    Shuffled rows are dealt into many parts, which Spark merges up to its usual size. Afterwards the session has its own
    settings again.
    """
    with _PARTS:
        steps, before = _IN_PARTS.get(spark, (0, None))
        before = before or {name: spark.conf.get(name, None) for name in SMALL_PARTS}
        _IN_PARTS[spark] = steps + 1, before
        in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        for name, value in SMALL_PARTS.items():
            if before[name] is None or name.endswith("Bytes") and in_bytes(before[name]) > in_bytes(value):
                spark.conf.set(name, value)
    try:
        yield
    finally:
        with _PARTS:
            steps, before = _IN_PARTS.pop(spark)
            if steps > 1:
                _IN_PARTS[spark] = steps - 1, before
            else:
                for name, value in before.items():
                    spark.conf.unset(name) if value is None else spark.conf.set(name, value)

"""Session helpers: a local session for tools and tests, shared work folders, and
materialisation of intermediate tables.

Intermediate tables are written as Parquet under the folder the cluster names in
``spark.checkpoint.dir``. Writing a table both cuts the lineage of iterative jobs and lets
a job survive the loss of executors: a lost task re-reads the written files instead of
recomputing the whole upstream plan.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_LOCK = threading.Lock()
_RUN_ROOTS: dict[str, str] = {}
_MEMO: dict[tuple[str, str], object] = {}
_BUILDING: dict[tuple[str, str], threading.RLock] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("trafficlens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _app_id(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return spark.conf.get("spark.app.id", "session")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster's ``spark.checkpoint.dir`` is used when set. Only when it is unset, as in a
    bare local session, a fresh folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="trafficlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_root(spark: SparkSession) -> str:
    """A folder private to this application under the checkpoint folder."""
    app = _app_id(spark)
    with _LOCK:
        root = _RUN_ROOTS.get(app)
        if root is None:
            root = f"{checkpoint_dir(spark).rstrip('/')}/trafficlens-{uuid.uuid4().hex[:12]}"
            _RUN_ROOTS[app] = root
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path for one intermediate table of this application."""
    return f"{run_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def write_work(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to the shared work folder; return a DataFrame over the files and
    the folder."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return a DataFrame over the files."""
    return write_work(df, name)[0]


def remove_work(spark: SparkSession, path: str) -> None:
    """Delete a folder that this application wrote itself with ``write_work``.

    Only paths under this application's own work folder are removed; anything else is
    left alone.
    """
    if not path.startswith(run_root(spark) + "/"):
        return
    try:
        jvm = spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)
    except Exception:
        pass


def inputs_state(spark: SparkSession, root: str) -> str:
    """A short text that changes when the tables in the folder ``root`` change: their sizes,
    file counts and times of change."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    total = fs.getContentSummary(path)
    state = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path))
    return hashlib.sha1(repr((total.getLength(), total.getFileCount(), state)).encode()).hexdigest()[:10]


def memo(spark: SparkSession, key: str, build: Callable[[], object]) -> object:
    """Build a shared intermediate once per application and key, then reuse it.

    Callers that ask at the same time wait for one build; a build that fails can be repeated.
    """
    full = (_app_id(spark), key)
    with _LOCK:
        building = _BUILDING.setdefault(full, threading.RLock())
    with building:
        if full not in _MEMO:
            _MEMO[full] = build()
        return _MEMO[full]

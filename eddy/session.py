"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that write files (sinks, checkpoints, staged tables) put them under the
folder the session names in ``spark.checkpoint.dir``.  On a cluster that is a
shared, fault-tolerant location set by the operator; the library only picks a
local folder of its own when the setting is absent (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "eddy", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and partition counts at runtime (broadcast
    only when the measured side is small, skew splitting for hot keys), and
    the session time zone is UTC so that event-time text and hour buckets mean
    the same on every machine.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Event times are UTC text; hour buckets and rendered times must be UTC too."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def tasks_for(spark: SparkSession, rows: int, task_rows: int) -> int | None:
    """How many tasks of about ``task_rows`` rows to shuffle to; None for few rows, which Spark deals out by itself."""
    tasks = rows // task_rows + 1
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    (local runs and tests) a fresh local folder is created and registered.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="eddy-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reaches."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be used with os functions."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local(path):
        os.makedirs(local_path(path), exist_ok=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's application.

    Operators that run Python over Arrow batches pickle references to functions
    of this package; workers must be able to import it.  When the package is
    not installed on the executors (or passed with ``--py-files``), it is
    zipped once per application into the shared folder and added with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = shared_dir(spark)
    folder = local_path(f"{base}/pyfiles/{app}") if is_local(base) else tempfile.mkdtemp(prefix="eddy-pyfiles-")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "eddy.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)

"""Spark session setup, shared storage, checkpointing and concurrent job submission."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    # Recording the Python call site makes building each column expression ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM won't JIT-compile larger methods, so skipping whole-stage codegen for them is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs repeat their stages; generated classes that stay cached also stay JIT-compiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_UNKNOWN_SIZE = 2**63 - 1

_folder_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. The master and resources come from ``spark-submit`` or ``settings``."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("latebird").config(map=options).getOrCreate()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make Spark checkpoint there.

    Only a local session may leave the setting unset. It gets a temporary folder that is removed
    when Python exits.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_folder or _create_temp_folder(sc.master))
    return configured_folder or sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="latebird-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{ensure_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss.

    A checkpoint inherits its plan's size estimate, and a join multiplies its inputs' estimates. In
    a loop the number of digits would grow exponentially and stall the planner, so estimates above
    ``Long.MaxValue`` are discarded.
    """
    spark = df.sparkSession
    ensure_shared_folder(spark)
    checkpointed = df.checkpoint()
    if estimate_size_in_bytes(checkpointed) <= _UNKNOWN_SIZE:
        return checkpointed
    scan = checkpointed._jdf.queryExecution().logical()
    jdf_no_stats = spark._jsparkSession.internalCreateDataFrame(
        scan.rdd(), scan.schema(), False
    )
    return DataFrame(jdf_no_stats, spark)


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df`` without reading any rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Final aggregation stages and boosting iterations leave most cores idle, so running several at
    once improves cluster utilisation. Actions inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

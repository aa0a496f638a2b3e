"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows of wide values, such as page bodies, that a Python worker is given at a time.
WIDE_ROWS_PER_BATCH = 500


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "backshelf") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: the session's checkpoint directory.

    On a cluster it must be set (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="backshelf-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built inside lose their shuffle files as soon as they end.

    For steps whose result is checkpointed at once: a job of several large
    shuffles then needs disk for one at a time. The session's own setting
    returns afterwards.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams first started inside keep their state in RocksDB, in at most two parts for each core.

    State then grows on local disk, not in executor memory. Every micro-batch writes
    files for every part, so many small parts cost more than the rows they hold. A
    restarted stream keeps what it started with. The session's own settings return afterwards.
    """
    parts = "spark.sql.shuffle.partitions"
    store = "spark.sql.streaming.stateStore"
    settings = {
        parts: str(min(int(spark.conf.get(parts)), 2 * spark.sparkContext.defaultParallelism)),
        f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{store}.rocksdb.boundedMemoryUsage": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def store_parsed(parsed: DataFrame) -> DataFrame:
    """What was parsed from page bodies, computed and stored at once.

    Meanwhile each Python worker is given few bodies at a time, so its memory does
    not grow with the number of pages. The session's own setting returns afterwards.
    """
    spark, setting = parsed.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    shared_dir(spark)
    before = spark.conf.get(setting)
    # The session may ask for smaller batches still; zero or less means no limit.
    rows = min(int(before), WIDE_ROWS_PER_BATCH) if int(before) > 0 else WIDE_ROWS_PER_BATCH
    spark.conf.set(setting, str(rows))
    try:
        return parsed.checkpoint()
    finally:
        spark.conf.set(setting, before)

"""Session settings and the shared folder for intermediate tables."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins at run
# time (broadcast when a side is measured small, split skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Costing windows are CPU-heavy per byte; keep post-shuffle partitions
    # from being coalesced into a few large ones.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "stockcost", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables, ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a temporary folder of its own; a
    cluster session stops, since its executors share no local folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = "file://" + tempfile.mkdtemp(prefix="stockcost-")
    _made.append((spark, folder))
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


# Lets Spark delete a query's shuffle files when the query ends, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that this process made, with the session that can delete them.
_made: list[tuple[SparkSession, str]] = []


def store(df: DataFrame, name: str = "table", rows_per_file: int = 0) -> DataFrame:
    """Compute ``df`` once for several consumers: write it as Parquet to the shared folder and read it back.

    This cuts the lineage, lets readers prune columns and survives lost
    executors.  The files go with :func:`discard`, or when the process ends.

    Parquet buffers at least a hundred rows of a file, and readers load thousands at once.
    For rows of megabytes, ``rows_per_file`` bounds both; 0 sets no bound."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    _made.append((spark, path))
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[None]:
    """Delete the tables stored inside this block, and its queries' shuffle files, as soon as they are of no more use."""
    shared_dir(spark)  # where this makes a folder, it is not one of those to delete
    before = list(_made)
    freed = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, freed)
        for made in [m for m in _made if m not in before]:
            _made.remove(made)
            _delete(*made)


def store_last(spark: SparkSession, make: Callable[[], DataFrame], name: str = "table") -> DataFrame:
    """Store the table that ``make`` returns and delete those that it stored on the way."""
    shared_dir(spark)  # where this makes a folder, it is not one of those to delete
    before = list(_made)
    table = store(make(), name)
    for made in [m for m in _made[:-1] if m not in before]:
        _made.remove(made)
        _delete(*made)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files behind tables that :func:`store` returned, once nothing reads them any more."""
    for df in tables:
        files = df.inputFiles()
        for made in [m for m in _made if files and m[1].rsplit("/", 1)[-1] in files[0]]:
            _made.remove(made)
            _delete(*made)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@atexit.register
def _delete_all() -> None:
    while _made:
        made = _made.pop()
        if made[0].sparkContext._jsc is not None:
            _delete(*made)

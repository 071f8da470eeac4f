"""Where jobs keep the tables and checkpoints they write.

Jobs that materialize intermediate results or maintain tables write them
under the session's shared checkpoint folder (``spark.checkpoint.dir``),
which a cluster points at storage every executor can reach.  A local
session without that setting gets a fresh folder of its own; a cluster
session without it is an error, since a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="metrotally-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tables/{name}-{uuid.uuid4().hex[:12]}"


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A small table stored as one Parquet row group scans as a single task;
    spreading it first lets the per-row work that follows use every core.
    A large input already scans as many splits and is left untouched, so
    this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a join side for broadcast only after counting it.

    Used for per-file, per-request or per-station tables that are small in
    practice but not bounded by construction: below ``max_rows`` they are
    broadcast, so the large side (which may hold one file or station many
    times over) is never shuffled on a skewed key; above it the join is
    left to a shuffle join with adaptive skew handling.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def ship_by_value(module) -> None:
    """Send a module's functions to Python workers by value.

    Functions run by ``applyInPandas`` and friends are pickled by reference
    when their module is importable on the Spark driver; workers that do not have
    this package installed could not load them.  Pickling the module by
    value makes the job self-contained.
    """
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once and must be identical each
    time (for example row numbering), and where recomputation after an
    executor loss would be costly.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

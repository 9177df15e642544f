"""Session helpers: building a session with sensible defaults and finding
the shared folder where jobs may write intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Starting points for a large cluster, applied by the command-line jobs when
# the submitter has not set them: many shuffle partitions that adaptive
# execution coalesces towards ~256 MB each, and scan splits of the same size.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def build_session(app_name: str = "trafficlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or stage intermediate tables write below it, so
    the data survives the loss of any executor. The folder is read from the
    session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/trafficlens/{purpose}/{uuid.uuid4().hex}"


# Folders this process wrote: intermediate results, and versions of lasting
# tables. Only these may be discarded.
_STORED: set[str] = set()
_PUBLISHED: set[str] = set()


def store(df):
    """Write ``df`` as Parquet below the checkpoint folder; returns
    ``(frame reading it, path)``."""
    spark = df.sparkSession
    path = scratch_path(spark, "stored")
    df.write.parquet(path)
    _STORED.add(path)
    return spark.read.schema(df.schema).parquet(path), path


def materialize(df):
    """Store ``df`` as Parquet below the checkpoint folder and return a frame
    reading it back.

    Used for derived tables that later steps reuse: the lineage is cut, so
    their plan is not re-expanded at each use, a lost executor does not force
    recomputation, and the optimizer sees the stored size when it chooses
    join strategies. (``Dataset.checkpoint`` would compute the frame twice
    unless it was cached first.)
    """
    return store(df)[0]


def track(path: str, lasting: bool = False) -> str:
    """Record ``path`` as a folder this process created, so that
    :func:`discard` may remove it later; ``lasting`` for parts of tables that
    outlive the step which wrote them."""
    (_PUBLISHED if lasting else _STORED).add(path)
    return path


def discard(spark, *paths: str) -> list[str]:
    """Remove folders that this process wrote once nothing reads them any more.
    Any other path is left alone; these are returned."""
    left = []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        if path not in _STORED and path not in _PUBLISHED:
            left.append(path)
            continue
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)
        _STORED.discard(path)
        _PUBLISHED.discard(path)
    return left


def store_alone(spark, compute):
    """Store the frame that ``compute()`` returns and remove everything else
    stored on the way to it, by this thread or others; returns
    ``(frame, path)``."""
    before = set(_STORED)
    df, path = store(compute())
    discard(spark, *(_STORED - before - {path}))
    return df, path

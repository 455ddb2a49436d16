"""Where a job keeps the files it writes: documents, staged merges, checkpoints.

Jobs that write (consolidate, ingest, upsert, streams) need a folder every executor
can reach. It comes from the session: ``spark.checkpoint.dir`` or the context's
checkpoint directory, which on a cluster names shared storage. Each run takes a fresh,
uniquely named subfolder, so concurrent or repeated runs never see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # Local mode runs on one machine, so a local folder is shared by every task.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docfold-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage that every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's checkpoint directory at the shared folder if it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/docfold-{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name, for databases a run creates."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local checkpoint or a cache.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

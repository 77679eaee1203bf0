"""Cutting lineage where every executor can read the result again."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame

from tessera.session import run_folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the folder in ``spark.checkpoint.dir``, so that a lost executor takes nothing with it.

    On a single machine a session without that setting gets a fresh temporary folder; on a cluster it is an error.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as Parquet files in the shared folder. Unlike a checkpoint its size is known, so Spark can tell whether it
    may be broadcast."""
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

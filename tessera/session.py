"""Where jobs put the files they write.

Jobs that publish results write under a folder the caller names. When the
caller names none, a fresh run folder is taken under the shared checkpoint
folder the cluster configures in ``spark.checkpoint.dir`` (or under
``spark.tessera.outputDir`` when that is set). Nothing here changes a session
setting, and nothing ever deletes a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tessera.outputDir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for run output: the output setting, else the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder for job output: set spark.checkpoint.dir (or "
            f"{OUTPUT_DIR_CONF}) to a folder every executor can reach, or pass an output path"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under :func:`shared_root`."""
    return f"{shared_root(spark)}/tessera-runs/{job}-{uuid.uuid4().hex[:12]}"

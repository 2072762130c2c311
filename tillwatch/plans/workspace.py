"""Where jobs keep intermediate and written tables.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; jobs read it from the session and never pick a
machine-local folder there. Only a local-mode session that names none (a
local run or a test) gets a fresh temporary folder of its own; a cluster
session without the setting is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a local one only where none is configured."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current)
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="tillwatch-")
        else:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "intermediate tables cannot live on one machine's disk"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location for a written table under the shared folder."""
    return os.path.join(shared_root(spark), "tillwatch", *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder, for one run's tables or state."""
    return os.path.join(output_path(spark, "runs"), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """``df`` written under a fresh path and read back: computed once, and safe from lost executors."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Later steps that read it several times then read the stored copy, and a lost
    executor costs a re-read instead of re-running the whole upstream plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

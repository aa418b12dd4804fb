"""Cutting lineage through the folder that all machines of a cluster share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a session without that setting, such as a local trial, gets a
    temporary folder of its own.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="rowpair-checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and return the written rows."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)

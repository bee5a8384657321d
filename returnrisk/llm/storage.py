"""Tables that a job writes to cut its lineage, in the folder all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Spark's checkpoint folder; a session without one runs locally and gets a temporary one."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR")))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Write a table once and read it back, so that later steps neither repeat nor lose its work."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

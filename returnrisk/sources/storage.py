"""Where jobs keep what they write.

Jobs that persist output (the feature table, model bundles, exports,
streaming progress) place it under the folder named by the session setting
``returnrisk.output.dir``, or else by ``spark.checkpoint.dir``, which a cluster
points at shared storage.  Later sessions with the same setting find, reuse
and replace it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_SETTING = "returnrisk.output.dir"


def output_root(spark: SparkSession) -> str:
    """The folder for lasting output; an error when none is set.

    Spark gives each session a folder of its own below
    ``spark.checkpoint.dir``; that one serves only sessions whose checkpoint
    folder was set in code.
    """
    root = (
        spark.conf.get(OUTPUT_SETTING, None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise RuntimeError(
            f"neither {OUTPUT_SETTING} nor spark.checkpoint.dir is set; point one at shared storage "
            "so jobs can keep their tables"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the output folder, e.g. for model_data_new."""
    return "/".join([output_root(spark), "returnrisk", *parts])

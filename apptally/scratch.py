"""Intermediate data, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing lives on one machine only, so a job survives the loss of any executor.
"""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from apptally.sources.filesystem import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="apptally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create an empty scratch folder under the shared folder."""
    return ManagedFolder(spark, shared_folder(spark), f"apptally_{purpose}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder and truncate the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute the aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = checkpoint(rows.observe(observation, *metric_exprs))
    return checkpointed_df, observation.get

"""Writers for results (overwritten on rerun) and side outputs (append-only)."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import count

from apptally.sources.filesystem import ManagedFolder, check_safe_to_overwrite
from apptally.sources.parquet import read_table

log = logging.getLogger(__name__)


def overwrite_writer(df: DataFrame, path: str, file_format: str) -> DataFrameWriter:
    """Return a writer that overwrites a previous result. Raise if `path` holds anything else."""
    check_safe_to_overwrite(df.sparkSession, path, f"part-*.{file_format}")
    return df.write.format(file_format).mode("overwrite").option("path", path)


def write_result(df: DataFrame, path: str) -> int:
    """Overwrite `path` with `df` as Parquet and return the row count observed during the write."""
    observation = Observation()
    overwrite_writer(
        df.observe(observation, count("*").alias("rows")), path, "parquet"
    ).save()
    log.info("%d rows written to %s", observation.get["rows"], path)
    return observation.get["rows"]


def write_side_output(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new `path/run=...` directory and read it back. Previous runs are kept."""
    run_dir = ManagedFolder(
        df.sparkSession, path, f"run={datetime.now(UTC):%Y%m%dT%H%M%S}"
    )
    write_result(df, run_dir.path)
    return read_table(df.sparkSession, run_dir.path, df.schema)

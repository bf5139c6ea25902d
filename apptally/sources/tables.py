"""Partitioned Parquet tables in the session catalog, updated by overwriting whole partitions.

Spark replaces partitions one at a time, so a crash could leave a change partially applied. Each
change is therefore staged in full under the table's `_pending` directory and marked ready. The
next writer commits any ready change before reading. Concurrent writers are not supported.
"""

import logging
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    sort_array,
    substring_index,
)
from pyspark.sql.types import DateType, StructType

from apptally.functions.literals import (
    collect_distinct_strings,
    is_in_null_safe,
    quote_sql_string,
)
from apptally.scratch import checkpoint
from apptally.session import set_default_conf
from apptally.sources import filesystem
from apptally.sources.filesystem import ManagedFolder

log = logging.getLogger(__name__)

ROWS_PER_FILE = 4_000_000
_ROWS_WORTH_A_TASK = 100_000
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Spark ignores directories with a leading underscore when listing data files.
_PENDING, _RECEIPTS = "_pending", "_receipts/ids"
_READY, _DONE = "ready", "done"

# Dates may be passed as strings, and are returned as strings if outside Python's date range.
PartitionValue = date | str | int | None


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, storage layout and metadata. The partition column is a date or integer."""

    schema: StructType
    partition_by: str
    cluster_by: tuple[str, ...]
    description: str
    labels: Mapping[str, str] = field(default_factory=dict)


def quote_identifier(name: str) -> str:
    """Quote an optionally qualified table or view name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {quote_sql_string(location)}"
    )


class StoredTable:
    """A catalog table with a declared layout.

    If `location` is set, the table is external and can be reopened without a metastore.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        layout: TableLayout,
        location: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.layout = layout
        self._sql_name = quote_identifier(name)
        self._external_location = location and filesystem.qualify_path(spark, location)
        self._partition_type = layout.schema[layout.partition_by].dataType
        # Spark would otherwise launch one file-listing task per partition.
        set_default_conf(spark, _LISTING_TASKS, spark.sparkContext.defaultParallelism)

    def open(self, create: bool = True) -> "StoredTable":
        """Open the table from the catalog or its location. If missing, create it when `create`."""
        location = self._external_location
        if self.spark.catalog.tableExists(self._sql_name):
            if location and location != filesystem.qualify_path(
                self.spark, self._path()
            ):
                raise ValueError(f"the table {self.name} is not at {location}")
            return self
        location_exists = location and filesystem.exists(self.spark, location)
        if not (create or location_exists):
            raise FileNotFoundError(f"there is no table {self.name}")
        location_clause = f"LOCATION {quote_sql_string(location)}" if location else ""
        self.spark.sql(
            f"CREATE TABLE {self._sql_name} ({self.layout.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({self.layout.partition_by}) {location_clause}"
        )
        self._describe_in_catalog()
        if location_exists:
            self.spark.catalog.recoverPartitions(self._sql_name)
        return self

    def companion(self, suffix: str, layout: TableLayout) -> "StoredTable":
        """Open an auxiliary table with `suffix` appended to this table's name and location."""
        location = self._external_location and self._external_location + suffix
        return StoredTable(self.spark, self.name + suffix, layout, location).open()

    def replace(self, rows: DataFrame) -> "StoredTable":
        """Create or fully replace the table from `rows`, which must be a scan or checkpoint.

        An existing table is dropped only after `rows` is checkpointed to the shared directory.
        """
        location = self._external_location
        if location:
            filesystem.check_safe_to_overwrite(
                self.spark, location, f"{self.layout.partition_by}=*"
            )
        location_exists = location and filesystem.exists(self.spark, location)
        if location_exists or self.spark.catalog.tableExists(self._sql_name):
            rows = checkpoint(self._conformed(rows))
        writer = self._clustered(rows).write.format("parquet").mode("overwrite")
        if location:
            writer = writer.option("path", location)
        writer = writer.option("partitionOverwriteMode", "static")
        writer.partitionBy(self.layout.partition_by).saveAsTable(self._sql_name)
        self._describe_in_catalog()
        return self

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        df = self.spark.table(self._sql_name).select(*self.layout.schema.fieldNames())
        return df if partitions is None else df.filter(self.is_in(partitions))

    def is_in(self, partitions: Collection[PartitionValue]) -> Column:
        """Return a null-safe predicate matching rows in `partitions`."""
        return is_in_null_safe(
            self.layout.partition_by, partitions, self._partition_type.simpleString()
        )

    def read_for_update(
        self, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Like `read`, but first commit pending changes and refresh table metadata."""
        self._catch_up()
        return self.read(partitions)

    def partitions(self, where: Column | None = None) -> list[PartitionValue]:
        """List partition values, optionally filtered by `where`, using only catalog metadata."""
        partition_col = self.layout.partition_by
        value = nullif(substring_index("partition", "=", -1), lit(_NULL_PARTITION))
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self._sql_name}").select(
            value.cast(self._partition_type).alias(partition_col)
        )
        filtered = partitions_df if where is None else partitions_df.filter(where)
        return [
            self._parsed(row[0])
            for row in filtered.select(filtered[0].cast("string")).collect()
        ]

    def partitions_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in `rows`. Their count does not scale with rows."""
        raw_values = rows.agg(
            sort_array(collect_distinct_strings(self.layout.partition_by))
        ).first()[0]
        return [self._parsed(raw_value) for raw_value in raw_values]

    def replace_partitions(
        self, rows: DataFrame, receipts: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in `rows`, leaving all others unchanged.

        `receipts` is a single column with the ids of the inputs this change consumes. They are
        recorded if and only if the change is committed, so a rerun can skip those inputs.
        """
        self._finish_pending()
        staging_dir = ManagedFolder(self.spark, self._path(_PENDING), "change")
        observation = Observation()
        self._conformed(rows).observe(observation, *self._sizes()).write.parquet(
            f"{staging_dir.path}/rows"
        )
        if receipts is not None:
            (kind,) = receipts.columns
            receipts.select(
                lit(kind).alias("kind"), col(kind).alias("id")
            ).write.parquet(f"{staging_dir.path}/receipts")
        filesystem.touch(self.spark, f"{staging_dir.path}/{_READY}")
        self._publish(staging_dir.path, observation.get)
        staging_dir.remove(first=_READY)

    def receipts(self, kind: str) -> DataFrame:
        """Return the input ids recorded by `replace_partitions` under the column name `kind`."""
        self._finish_pending()
        if not filesystem.exists(self.spark, self._path(_RECEIPTS)):
            return self.spark.range(0).toDF(kind)
        receipts_df = self._read_receipts(self._path(_RECEIPTS))
        return receipts_df.filter(col("kind") == kind).select(col("id").alias(kind))

    def drop_partitions(self, where: Column) -> list[PartitionValue]:
        """Drop non-null partitions matching `where`, delete their files and return their values."""
        self._catch_up()
        dropped = [value for value in self.partitions(where) if value is not None]
        specs = [
            f"PARTITION ({self.layout.partition_by} = {quote_sql_string(value)})"
            for value in dropped
        ]
        if self._details()["Type"] != "MANAGED":
            # Dropping an external table's partition does not delete its files, so empty it first.
            nulls = ", ".join(["NULL"] * (len(self.layout.schema) - 1))
            for spec in specs:
                self.spark.sql(
                    f"INSERT OVERWRITE {self._sql_name} {spec} SELECT {nulls} LIMIT 0"
                )
        if specs:
            self.spark.sql(
                f"ALTER TABLE {self._sql_name} DROP IF EXISTS {', '.join(specs)}"
            )
        return dropped

    def _parsed(self, text: str | None) -> PartitionValue:
        if text is None:
            return None
        if self._partition_type != DateType():
            return int(text)
        return text if text.startswith(("0000", "+", "-")) else date.fromisoformat(text)

    def _publish(
        self, staging_path: str, stats: Mapping[str, int] | None = None
    ) -> None:
        """Commit a staged, ready change to the table. This is idempotent."""
        staged = self.spark.read.schema(self.layout.schema).parquet(
            f"{staging_path}/rows"
        )
        # `insertInto` ignores this as a writer option, and session config is shared across threads.
        self.spark.sql(
            f"ALTER TABLE {self._sql_name} "
            "SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
        )
        self.spark.catalog.refreshTable(self._sql_name)
        clustered = self._clustered(staged, stats).select(
            *self.spark.table(self._sql_name).columns
        )
        clustered.write.insertInto(self._sql_name, overwrite=True)
        if filesystem.exists(self.spark, f"{staging_path}/receipts"):
            receipts = self._read_receipts(f"{staging_path}/receipts")
            receipts.write.mode("append").parquet(self._path(_RECEIPTS))

    def _finish_pending(self) -> None:
        for staging_path in filesystem.children(self.spark, self._path(_PENDING)):
            is_ready = filesystem.exists(self.spark, f"{staging_path}/{_READY}")
            if is_ready and not filesystem.exists(
                self.spark, f"{staging_path}/{_DONE}"
            ):
                log.warning(
                    "finishing the change that a stopped run left in %s", staging_path
                )
                self._publish(staging_path)
                filesystem.touch(self.spark, f"{staging_path}/{_DONE}")

    def _catch_up(self) -> None:
        """Commit pending changes and refresh table metadata.

        Without a metastore, partitions added by other sessions must be recovered from storage.
        """
        self._finish_pending()
        if self._external_location and filesystem.exists(
            self.spark, self._external_location
        ):
            self.spark.catalog.recoverPartitions(self._sql_name)
        self.spark.catalog.refreshTable(self._sql_name)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        schema = self.layout.schema
        return rows.select(
            *(col(column.name).cast(column.dataType) for column in schema)
        )

    def _sizes(self) -> list[Column]:
        partition_count = approx_count_distinct(self.layout.partition_by)
        return [count("*").alias("rows"), partition_count.alias("partitions")]

    def _clustered(
        self, rows: DataFrame, stats: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Range-partition and sort `rows` so each file holds one range of the cluster columns.

        Ordering partitions by hash interleaves small and large ones, so no single task writes all
        the small files. Input position breaks ties so that even duplicate rows can be split across
        tasks; for a file scan it is deterministic across retries.
        """
        layout = self.layout
        rows = self._conformed(rows)
        stats = stats or rows.agg(*self._sizes()).first().asDict()
        parallelism = self.spark.sparkContext.defaultParallelism
        target_parallelism = min(
            parallelism, max(stats["partitions"], stats["rows"] // _ROWS_WORTH_A_TASK)
        )
        num_tasks = max(1, target_parallelism, math.ceil(stats["rows"] / ROWS_PER_FILE))
        sort_cols = (layout.partition_by, *layout.cluster_by)
        return (
            rows.withColumn("origin", monotonically_increasing_id())
            .repartitionByRange(
                num_tasks, F.hash(layout.partition_by), *sort_cols, "origin"
            )
            .drop("origin")
            .sortWithinPartitions(*sort_cols)
        )

    def _describe_in_catalog(self) -> None:
        properties = {"comment": self.layout.description, **self.layout.labels}
        pairs = ", ".join(
            f"{quote_sql_string(key)} = {quote_sql_string(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(f"ALTER TABLE {self._sql_name} SET TBLPROPERTIES ({pairs})")

    def _details(self) -> dict[str, str]:
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._sql_name}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def _path(self, *inside: str) -> str:
        return "/".join([self._details()["Location"], *inside])

    def _read_receipts(self, path: str) -> DataFrame:
        return self.spark.read.schema("kind string, id bigint").parquet(path)

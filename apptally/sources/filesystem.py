"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

import uuid
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, so the catalog and writers resolve it the same way."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the paths directly under `folder`, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().toString() for status in fs.listStatus(hadoop_path))


def check_safe_to_overwrite(spark: SparkSession, folder: str, pattern: str) -> None:
    """Raise unless all visible entries match `pattern`, to avoid overwriting a mistyped path."""
    for path in children(spark, folder):
        name = path.rpartition("/")[2]
        if not (name.startswith(("_", ".spark-")) or fnmatchcase(name, pattern)):
            raise FileExistsError(f"refusing to replace {folder}, which holds {name}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


class ManagedFolder:
    """A uniquely named folder created by this run. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}_{uuid.uuid4().hex}"
        self.path = qualify_path(spark, f"{parent.rstrip('/')}/{self.name}")
        fs, hadoop_path = _resolve_path(spark, self.path)
        fs.mkdirs(hadoop_path)

    def remove(self, first: str | None = None) -> None:
        """Delete the folder recursively, starting with the entry `first` when order matters."""
        for path in [f"{self.path}/{first}", self.path] if first else [self.path]:
            fs, hadoop_path = _resolve_path(self._spark, path)
            if not fs.delete(hadoop_path, True):
                raise OSError(f"could not remove {path}")

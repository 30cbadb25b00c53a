"""File utilities for any Hadoop file system, and scratch storage shared by all executors."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from hydrolake.session import temporary_settings


class MissingInputError(FileNotFoundError):
    """Raised when a job's input path does not exist."""


def join_path(base_path: str, *names: str) -> str:
    """Join path segments onto a base path."""
    return "/".join([base_path.rstrip("/"), *names])


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def has_child_with_prefix(spark: SparkSession, directory: str, prefix: str) -> bool:
    """Return whether any direct child of the directory has a name starting with `prefix`."""
    file_system, pattern = _get_filesystem_and_path(
        spark, f"{escape_glob(join_path(directory, prefix))}*"
    )
    return bool(file_system.globStatus(pattern))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def required(spark: SparkSession, path: str) -> str:
    """Return the input path, raising `MissingInputError` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"there is no input at {path}")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, qualified with its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a temporary folder that lasts
    as long as the process.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="hydrolake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


class ScratchFolder:
    """A unique directory under the checkpoint directory; the only kind this library deletes."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._path = join_path(
            get_checkpoint_dir(spark), f"hydrolake-{purpose}-{uuid.uuid4().hex}"
        )

    @property
    def path(self) -> str:
        return self._path

    def child(self, *names: str) -> str:
        """Return a path under this directory."""
        return join_path(self._path, *names)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the DataFrame to this directory and read it back, truncating its lineage."""
        # The upstream shuffle files are no longer needed once the result is written.
        cleanup_settings = {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
        }
        with temporary_settings(rows.sparkSession, cleanup_settings):
            rows.write.parquet(self._path)
        return self._spark.read.schema(rows.schema).parquet(self._path)

    def files(self, pattern: str) -> list[str]:
        """List files matching a glob. The pattern and results are relative to this directory."""
        file_system, glob_path = _get_filesystem_and_path(
            self._spark, self.child(pattern)
        )
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in file_system.globStatus(glob_path)
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def rename(self, old_path: str, new_path: str) -> None:
        """Rename a file within this directory."""
        file_system, source = _get_filesystem_and_path(
            self._spark, self.child(old_path)
        )
        if not file_system.rename(
            source, _hadoop_path(self._spark, self.child(new_path))
        ):
            raise OSError(f"could not rename {old_path} to {new_path} in {self._path}")

    def discard(self, *names: str) -> None:
        """Recursively delete this directory or one of its subdirectories."""
        file_system, hadoop_path = _get_filesystem_and_path(
            self._spark, self.child(*names)
        )
        file_system.delete(hadoop_path, True)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame in the checkpoint directory, keeping the files for later reads."""
    return ScratchFolder(rows.sparkSession, purpose).store(rows)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame in the checkpoint directory for the duration of a `with` block.

    Unlike a cache, the result survives executor loss and changes to the source files.
    """
    scratch_dir = ScratchFolder(rows.sparkSession, "rows")
    try:
        yield scratch_dir.store(rows)
    finally:
        scratch_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a `with` block. Lost cache blocks are recomputed."""
    # For such a short-lived cache, compressing strings takes longer than all reads combined.
    cache_settings = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    with temporary_settings(rows.sparkSession, cache_settings):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()

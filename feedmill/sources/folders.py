"""Hadoop file system helpers and scratch space on shared storage.

The library deletes only folders created by the current process. ``register_new_folder`` records
ownership before a folder is written, and ``delete_if_owned`` ignores all other paths.
"""

import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from feedmill.session import is_local

_owned_folders: set[str] = set()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    statuses = file_system.listStatus(hadoop_path)
    return sorted(statuses[index].getPath().getName() for index in range(len(statuses)))


def file_fingerprints(spark: SparkSession, path: str) -> dict[str, str]:
    """Return a fingerprint-to-path mapping for the file at ``path``, or for every data file under it.

    A fingerprint hashes the file's path, size and modification time, so it changes when the file is rewritten.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    paths_by_fingerprint = {}
    pending = (
        [file_system.getFileStatus(hadoop_path)]
        if file_system.exists(hadoop_path)
        else []
    )
    while pending:
        status = pending.pop()
        entry_path = status.getPath()
        if status.isDirectory():
            pending += [
                child
                for child in file_system.listStatus(entry_path)
                if child.getPath().getName()[0] not in "._"
            ]
        else:
            metadata = f"{entry_path} {status.getLen()} {status.getModificationTime()}"
            paths_by_fingerprint[uuid.uuid5(uuid.NAMESPACE_URL, metadata).hex] = (
                entry_path.toString()
            )
    return paths_by_fingerprint


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that must not exist yet."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def register_new_folder(spark: SparkSession, path: str) -> str:
    """Register the folder ``path`` as owned by this process. It must not exist yet."""
    if exists(spark, path):
        raise FileExistsError(
            f"{path} exists already; is another job writing to the same table?"
        )
    _owned_folders.add(path)
    return path


def delete_if_owned(spark: SparkSession, folder: str, child: str | None = None) -> bool:
    """Delete ``folder``, or one ``child`` of it, if this process owns the folder. Returns whether it was deleted."""
    if folder not in _owned_folders or child == ".." or "/" in (child or ""):
        return False
    file_system, hadoop_path = _resolve_path(
        spark, f"{folder}/{child}" if child else folder
    )
    if not child:
        _owned_folders.remove(folder)
    return file_system.delete(hadoop_path, True)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="feedmill-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Register and return a unique path in the shared folder."""
    return register_new_folder(
        spark, f"{shared_folder(spark)}/feedmill-{purpose}-{uuid.uuid4().hex}"
    )


class Scratch:
    """Temporary storage in the shared folder for intermediate results that must survive executor loss.

    Files are deleted when the ``with`` block ends or ``release`` is called, or else on application exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.path = new_folder(spark, "scratch")

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to Parquet and read it back, to truncate its lineage and get accurate size statistics."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        file_system, hadoop_path = _resolve_path(self.spark, self.path)
        file_system.deleteOnExit(hadoop_path)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return stored_df.select(*df.columns) if partition_by else stored_df

    def release(self) -> None:
        delete_if_owned(self.spark, self.path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` in scratch space, where it stays readable until the application exits."""
    return Scratch(df.sparkSession).keep(df, partition_by)

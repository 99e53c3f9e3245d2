"""Paths on storage shared by all executors: HDFS, an object store, or local disk in local mode."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

from bestiary.session import is_local


class SharedPath:
    """A file or directory, accessed through the same Hadoop file system that Spark uses to read it."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def names(self) -> list[str]:
        """List the names of this directory's immediate children."""
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def files(self) -> list[str]:
        """Recursively list relative file paths, including the hidden files that Spark's readers skip."""
        paths = []
        file_iterator = self._file_system.listFiles(self._path, True)
        prefix = f"{self.absolute()}/"
        while file_iterator.hasNext():
            paths.append(file_iterator.next().getPath().toString().removeprefix(prefix))
        return sorted(paths)

    def stamp(self) -> str:
        """Return a fingerprint of the file's size and modification time, which changes when it is replaced."""
        status = self._file_system.getFileStatus(self._path)
        return f"{status.getLen()}-{status.getModificationTime()}"

    def partition_columns(self) -> list[str]:
        """Infer partition columns from Hive-style ``name=value`` subdirectories, outermost first."""
        matches = self._file_system.globStatus((self / "*=*")._path)
        if not matches or not matches[0].isDirectory():
            return []
        name = matches[0].getPath().getName()
        return [name.split("=")[0], *(self / name).partition_columns()]

    def absolute(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_file = SharedPath(self.spark, f"{self.uri}.{unique_name('draft')}")
        with closing(self._file_system.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.rename_to(self)

    def rename_to(self, destination: "SharedPath") -> None:
        if destination.exists() or not self._file_system.rename(
            self._path, destination._path
        ):
            raise FileExistsError(f"{destination.uri} was created by another writer")


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="bestiary-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return SharedPath(spark, checkpoint_dir)


def output_folder(spark: SparkSession, target: str | None) -> SharedPath:
    """Return a job's output directory: ``target``, or a unique path under the checkpoint directory."""
    return (
        SharedPath(spark, target)
        if target
        else shared_folder(spark) / unique_name("bestiary-run")
    )


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[SharedPath]:
    """Yield a unique staging directory that is deleted on success and kept for inspection on failure."""
    staging_dir = shared_folder(spark) / unique_name("bestiary-staging")
    yield staging_dir
    staging_dir._file_system.delete(staging_dir._path, True)

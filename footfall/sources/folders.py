"""Directories on the cluster's shared file system, and file operations that the DataFrame API does not provide."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory on any file system that Spark can read. ``folder / "name"`` returns a child directory or file."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._hadoop_path).isFile()

    def file_count(self) -> int:
        return self._files.getContentSummary(self._hadoop_path).getFileCount()

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus((self / pattern)._hadoop_path) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, or None if nothing matches."""
        matches = self._files.globStatus((self / pattern)._hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        if target.exists() or not self._files.rename(
            temp_file._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"{target.path} could not be created; is another job writing here?"
            )

    def hand_over(self, pattern: str, target: Folder) -> None:
        """Move the files that match a ``<subfolder>/<file>`` glob pattern into the same subfolders of ``target``."""
        for status in self._files.globStatus((self / pattern)._hadoop_path) or ():
            file = status.getPath()
            subfolder = target / file.getParent().getName()
            self._files.mkdirs(subfolder._hadoop_path)
            if not self._files.rename(file, (subfolder / file.getName())._hadoop_path):
                raise OSError(f"{file} could not be moved to {subfolder.path}")


class ManagedFolder(Folder):
    """A directory with a unique random name. These are the only directories that the library ever deletes."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application ends. It must already exist when this is called."""
        self._files.deleteOnExit(self._hadoop_path)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, job: str, path: str | None = None) -> Folder:
    """Return a job's output directory: ``path`` if given, otherwise a new one under the shared root."""
    return Folder(
        spark,
        (
            str(path)
            if path
            else f"{shared_root(spark)}/footfall/{job}-{uuid.uuid4().hex}"
        ),
    )


def staging_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new directory under the shared root for intermediate results."""
    return ManagedFolder(
        Folder(spark, f"{shared_root(spark)}/footfall/staging"), "scratch"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary ``staging_folder`` and delete it when the context exits."""
    folder = staging_folder(spark)
    try:
        yield folder
    finally:
        folder.remove()

"""File and folder operations on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from landfall.errors import LandfallError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class OwnedFolder:
    """A folder that this run created and can therefore safely delete."""

    path: str
    remove: Callable[[], object]


class Storage:
    """Hadoop FileSystem wrapper that uses the session's connectors and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self._resolve(path)
        return file_system.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including the file system scheme."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        file_system, hadoop_path = self._resolve(path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        file_system, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().toString()
            for status in file_system.globStatus(hadoop_path) or ()
        ]

    def data_files(self, folder: str) -> list[str]:
        """List file names, excluding markers and checksums, without a JVM call per file."""
        file_system, pattern = self._resolve(f"{folder}/[^._]*")
        statuses = file_system.globStatus(pattern)
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def read_text(self, path: str) -> str:
        """Read a small metadata file as text."""
        file_system, hadoop_path = self._resolve(path)
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_tail(self, path: str, size: int) -> bytes:
        file_system, hadoop_path = self._resolve(path)
        with closing(file_system.open(hadoop_path)) as stream:
            stream.seek(max(0, file_system.getFileStatus(hadoop_path).getLen() - size))
            return bytes(stream.readAllBytes())

    def write_text(self, path: str, text: str) -> None:
        """Create a small metadata file atomically."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        file_system, hadoop_path = self._resolve(temp_path)
        with closing(file_system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def touch(self, path: str) -> None:
        """Create an empty marker file, raising if it already exists."""
        file_system, hadoop_path = self._resolve(path)
        file_system.create(hadoop_path, False).close()

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, raising if the target already exists."""
        file_system, destination = self._resolve(target)
        if file_system.exists(destination):
            raise FileExistsError(target)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(self._path_class(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def new_folder(self, parent: str, label: str) -> OwnedFolder:
        """Create a uniquely named folder. Only folders created this way support deletion."""
        path = f"{parent}/{label}-{uuid.uuid4().hex}"
        file_system, hadoop_path = self._resolve(path)
        file_system.mkdirs(hadoop_path)
        return OwnedFolder(path, remove=lambda: file_system.delete(hadoop_path, True))

    def _resolve(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that all executors can access."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise LandfallError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return spark.sparkContext.getCheckpointDir()


def create_workspace(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder for output that must outlive the call that wrote it."""
    return Storage(spark).new_folder(shared_folder(spark), label).path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield an empty shared folder and delete it on exit."""
    folder = Storage(spark).new_folder(shared_folder(spark), label)
    try:
        yield folder.path
    finally:
        folder.remove()

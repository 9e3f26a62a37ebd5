"""Path helpers for any Hadoop file system that Spark is configured to use."""

import re
import uuid
from contextlib import closing
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A file system path that may or may not exist. Does not support deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self}/{name}")

    def absolute(self) -> "Folder":
        """Return the fully qualified path, including its scheme."""
        return Folder(self._spark, self._files.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def set_modified(self, epoch_seconds: int) -> None:
        self._files.setTimes(self._path, epoch_seconds * 1000, -1)

    def create(self) -> Self:
        self._files.mkdirs(self._path)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return [
            name
            for name in self._tails(self._files.listStatus(self._path), 1)
            if name.startswith(prefix)
        ]

    def matching(self, *patterns: str) -> list[str]:
        """Return the sorted relative paths that match any glob pattern. All patterns must have the same depth."""
        if not patterns:
            return []
        escaped_root = re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", self._text)
        glob = Folder(self._spark, f"{escaped_root}/{{{','.join(patterns)}}}")
        return self._tails(
            self._files.globStatus(glob._path), patterns[0].count("/") + 1
        )

    def _tails(self, statuses: JavaObject | None, depth: int) -> list[str]:
        """Return the last ``depth`` components of each path, fetching the listing from the JVM as a single string."""
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined = (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            if paths
            else ""
        )
        return sorted(
            {"/".join(path.split("/")[-depth:]) for path in joined.split("\0") if path}
        )

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._files.create(self._path)) as stream:
            stream.write(content)

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot move {self} to {target}: is another writer at work?"
            )


class ScratchDirectory(Folder):
    """A randomly named temporary directory that is safe to delete because this instance created it."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

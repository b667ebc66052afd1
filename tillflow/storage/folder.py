"""File operations for tables on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Paths created by this process. Nothing else is ever deleted.
_own_paths: set[str] = set()


class Folder:
    """A directory whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def uri_of(self, name: str) -> str:
        """Return an entry's URI, with characters such as spaces percent-encoded."""
        return self._at(name).toUri().toString()

    def holds(self, other: "Folder") -> bool:
        """Return whether ``other`` is this directory or is nested under it."""
        return f"{other.path}/".startswith(f"{self.path}/")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str = "") -> str:
        """Create a directory if it does not exist, and return its path."""
        self._fs.mkdirs(self._at(name))
        return (self / name).rstrip("/")

    def names(self, name: str = "") -> list[str]:
        """List a directory's entries in sorted order, excluding hidden ones as Spark does."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not _is_hidden(entry))

    def sizes(self, name: str) -> dict[str, int]:
        """Return the byte size of each file in ``name``, keyed by path relative to this folder."""
        entries = (
            (s.getPath().getName(), s.getLen())
            for s in self._fs.listStatus(self._at(name))
        )
        return {
            f"{name}/{entry}": size for entry, size in entries if not _is_hidden(entry)
        }

    def is_empty(self, name: str = "") -> bool:
        """Return whether a directory is missing or has no entries, including hidden ones."""
        return (
            not self.exists(name)
            or not self._fs.listStatusIterator(self._at(name)).hasNext()
        )

    def move(self, source: str, target: str) -> None:
        """Rename an entry. Fails if the target exists, which indicates a concurrent writer."""
        if self.exists(target):
            raise FileExistsError(
                f"{self / target} exists already; is a second writer running?"
            )
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {self / source} to {self / target}")
        if self.owns(source):
            _own_paths.discard(self / source)
            _own_paths.add(self / target)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically."""
        with self.draft() as staging_file:
            stream = self._fs.create(self._at(staging_file), False)
            try:
                stream.write(content)
            finally:
                stream.close()
            self.move(staging_file, name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a hidden staging name. The entry is deleted on exit unless it was moved."""
        name = self.fresh_name("_draft-")
        try:
            yield name
        finally:
            if self.owns(name):
                self.discard(name)

    def fresh_name(self, prefix: str) -> str:
        """Generate a unique name and register it as owned, which ``discard`` requires."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _own_paths.add(self / name)
        return name

    def owns(self, name: str) -> bool:
        """Return whether this process created the entry, or its parent, using ``fresh_name``."""
        return not _own_paths.isdisjoint(
            (self / name, (self / name).rpartition("/")[0])
        )

    def discard(self, name: str) -> None:
        """Recursively delete an entry owned by this process (see ``fresh_name``)."""
        self._fs.delete(self._own(name), True)
        self._fs.cancelDeleteOnExit(self._at(name))
        _own_paths.discard(self / name)

    def discard_at_exit(self, name: str) -> None:
        """Mark an entry owned by this process for deletion when the application exits."""
        self._fs.deleteOnExit(self._own(name))

    def _own(self, name: str):
        if not self.owns(name):
            raise ValueError(
                f"{self / name} was not made by this run and is left alone"
            )
        return self._at(name)


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or name.startswith("_") and "=" not in name

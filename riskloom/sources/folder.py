"""File system helpers for tables, built on the Hadoop FileSystem API so any Spark URI works."""

import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    def uri(self, rel_path: str) -> str:
        return f"{self.path}/{rel_path}"

    def qualified_path(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def is_same(self, other: "Folder") -> bool:
        return self.qualified_path() == other.qualified_path()

    def exists(self, rel_path: str = "") -> bool:
        return self._file_system.exists(self._hadoop_path(self.uri(rel_path)))

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        paths = self._list([self.path]) if self.exists() else []
        return sorted(
            name for path in paths if not is_hidden(name := path.rpartition("/")[2])
        )

    def contents(self, subdirs: Sequence[str]) -> list[str]:
        """Return the sorted child paths of ``subdirs``, which must all be at the same depth."""
        if not subdirs:
            return []
        depth = subdirs[0].count("/") + 2
        paths = self._list(map(self.uri, subdirs))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_lines(self, rel_path: str) -> list[str]:
        with closing(
            self._file_system.open(self._hadoop_path(self.uri(rel_path)))
        ) as stream:
            return bytes(stream.readAllBytes()).decode().splitlines()

    def write_lines(self, rel_path: str, lines: Iterable[str]) -> None:
        """Create a text file, failing if it already exists."""
        path = self._hadoop_path(self.uri(rel_path))
        with closing(self._file_system.create(path, False)) as stream:
            stream.write("\n".join(lines).encode())

    def note(self, rel_path: str, lines: Iterable[str]) -> None:
        """Create a small text file if it does not exist. Readers never see a partial write."""
        if not self.exists(rel_path):
            parent, separator, _ = rel_path.rpartition("/")
            tmp_path = f"{parent}{separator}.{uuid.uuid4().hex}"
            self.write_lines(tmp_path, lines)
            self._file_system.rename(
                *(self._hadoop_path(self.uri(p)) for p in (tmp_path, rel_path))
            )

    def make_folder(self, rel_path: str) -> None:
        if not self._file_system.mkdirs(self._hadoop_path(self.uri(rel_path))):
            raise OSError(f"cannot create {self.uri(rel_path)}")

    def _list(self, uris: Iterable[str]) -> list[str]:
        # Pass paths to and from the JVM as one string; a Py4J call per path would take minutes.
        jvm = self._spark._jvm
        hadoop = jvm.org.apache.hadoop
        string_utils = hadoop.util.StringUtils
        dirs = string_utils.stringToPath(string_utils.getStrings("\n".join(uris), "\n"))
        paths = hadoop.fs.FileUtil.stat2Paths(self._file_system.listStatus(dirs))
        return jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()

    @cached_property
    def _hadoop_path(self):
        return self._spark._jvm.org.apache.hadoop.fs.Path

    @cached_property
    def _file_system(self):
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path(self.path).getFileSystem(hadoop_conf)

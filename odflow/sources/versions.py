"""The versions of a stored table: which folders hold its rows now, and which held them before.

Every write puts its rows into a folder of its own. What makes them the table is one small file in
``_versions`` that names all folders of the new state. It appears under its final name in a single
step, so readers find the state before or the one after, never a mixture, and a write that stops halfway leaves the
table as it was.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Version:
    """One complete state: its columns, its folders, each with the value that its rows share (or None), and a tag."""

    columns: dict
    folders: list
    tag: str | None = None
    number: int = 0

    def where(self, wanted: Callable[[str | None], bool]) -> Version:
        """The state without the folders whose value is not wanted."""
        return replace(self, folders=[f for f in self.folders if wanted(f[0])])


class VersionLog:
    """The version files of one table folder."""

    def __init__(self, spark: SparkSession, table: str):
        self.jvm, self.gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
        self.folder = f"{table}/_versions"
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path("").getFileSystem(self.conf)

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def numbers(self) -> list[int]:
        """The numbers of all versions, oldest first."""
        if not self.fs.exists(self._path("")):
            return []
        names = [s.getPath().getName() for s in self.fs.listStatus(self._path(""))]
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit())

    def get(self, number: int | None = None) -> Version | None:
        """A version by number, or the current one; None for a table that was never written."""
        if number is None:
            number = max(self.numbers(), default=None)
            if number is None:
                return None
        stream = self.fs.open(self._path(f"{number:08d}.json"))
        try:
            text = self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(**json.loads(text))

    def commit(self, change: Callable[[Version | None], Version]) -> Version:
        """Make ``change(current version)`` the current one; if another write comes first, change that one instead."""
        options = self.gateway.new_array(self.jvm.org.apache.hadoop.fs.Options.Rename, 0)
        while True:
            last = self.get()
            new = replace(change(last), number=last.number + 1 if last else 1)
            draft = self._path(f".{uuid.uuid4().hex}")
            stream = self.fs.create(draft, False)
            stream.write(bytearray(json.dumps(asdict(new)).encode()))
            stream.close()
            try:
                self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.fs.getUri(), self.conf).rename(
                    draft, self._path(f"{new.number:08d}.json"), options)
                return new
            except Py4JJavaError as e:
                self.fs.delete(draft, False)
                if "FileAlreadyExists" not in e.java_exception.getClass().getName():
                    raise

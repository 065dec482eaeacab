"""Tables published together, as releases that readers see whole or not at all.

Each release is a folder of its own that never changes once it is published. Which one is
current is told by the names in the folder ``_switches``: every switch adds an empty file, named by its
number and its release, and the last name counts. Adding a file is a single step on every file
system, object stores included, so there is no moment at which readers find a mixture or nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from clinicflow.sinks.store import TableStore


@dataclass(frozen=True)
class Releases:
    """The releases under ``root``. Earlier ones stay until their folders are deleted by hand."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    def _path(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.root.rstrip("/"), "_switches", *parts]))

    def _files(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _switches(self) -> list[str]:
        files, folder = self._files(), self._path()
        return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []

    def _switch(self, release: str) -> None:
        switches = self._switches()
        number = int(switches[-1].split("-")[0]) + 1 if switches else 1
        self._files().create(self._path(f"{number:012d}-{release}"), False).close()

    def published(self) -> list[str]:
        """The names of all complete releases, in the order of their publication."""
        return list(dict.fromkeys(name.split("-")[1] for name in self._switches()))

    def tables(self, release: str) -> TableStore:
        """The tables of a release."""
        return TableStore(self.spark, f"{self.root.rstrip('/')}/{release}", self.format)

    def current(self) -> TableStore:
        """The tables of the current release. They stay the same for whoever holds them, also
        when another release is published meanwhile."""
        switches = self._switches()
        if not switches:
            raise LookupError(f"nothing is published in {self.root}")
        return self.tables(switches[-1].split("-")[1])

    @contextmanager
    def publication(self) -> Iterator[TableStore]:
        """A new store to write tables to. It becomes the current release when the block ends;
        if the block fails, readers never see it."""
        release = uuid.uuid4().hex
        yield self.tables(release)
        self._switch(release)

    def return_to(self, release: str) -> None:
        """Makes an earlier release current again, as it was."""
        if release not in self.published():
            raise LookupError(f"{release} is no published release of {self.root}")
        self._switch(release)

"""Tables that are replaced part by part while others read them.

The rows of a table lie in parts, such as months, each in a folder of its own that is never
changed.  A small file lists the folders of one version.  Publishing writes the new parts, then
that file under a temporary name, and renames it to the next version number: a single step, so
readers see all of a change or nothing, and a stop in between leaves the version before.  One
writer at a time publishes to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from ridelake.sources.files import _create_marker, _fs, _read_text

PART = "__part"


class VersionedTable:
    """A Parquet table below ``folder`` with columns ``schema``; ``part`` names the part of a row."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, part: Column):
        self.spark, self.folder, self.schema, self.part = spark, folder, schema, part

    def version(self) -> int:
        """Number of the current version; 0 before the first."""
        fs, folder = _fs(self.spark, f"{self.folder}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n) for n in names if n.isdigit()), default=0)

    def parts(self) -> dict[str, str]:
        """The current version's parts and their folders."""
        version = self.version()
        return json.loads(_read_text(self.spark, f"{self.folder}/versions/{version:08d}")) if version else {}

    def read(self, only: Iterable[str] | None = None) -> DataFrame:
        """The current version, or just the parts named; other parts' files are not touched."""
        parts = self.parts()
        folders = [parts[p] for p in (parts if only is None else only) if p in parts]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def publish(self, rows: DataFrame) -> int:
        """Replace every part that ``rows`` has rows of by those rows; returns the new version."""
        parts = self.parts()
        data = f"{self.folder}/data/{uuid.uuid4().hex}"
        columns = self.spark.createDataFrame([], self.schema).columns
        (rows.select(*columns, self.part.alias(PART)).hint("rebalance", PART)
         .write.partitionBy(PART).parquet(data))
        fs, written = _fs(self.spark, data)
        for status in fs.listStatus(written):
            name = status.getPath().getName()
            if name.startswith(f"{PART}="):
                parts[name.removeprefix(f"{PART}=")] = f"{data}/{name}"
        version = self.version() + 1
        draft = f"{self.folder}/versions/draft-{uuid.uuid4().hex}"
        _create_marker(self.spark, draft, json.dumps(parts))
        _, target = _fs(self.spark, f"{self.folder}/versions/{version:08d}")
        if fs.exists(target) or not fs.rename(_fs(self.spark, draft)[1], target):
            raise RuntimeError(f"version {version} of {self.folder} was published by another writer")
        return version

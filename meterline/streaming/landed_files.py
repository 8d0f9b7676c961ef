"""A streaming source of landed files that sees every name and binds columns by position.

The source keeps its own log of arrivals beside the query's checkpoint: each new batch of keys is
one numbered file, written before Spark is told of it. Spark's checkpoint records which numbers were
processed, so a restart repeats no file and leaves none out, in whatever order files arrive.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from meterline.sources.arrow_files import open_folder, read_row_group, row_groups


@dataclass
class LandedFile(InputPartition):
    key: str


class LandedFileReader(DataSourceStreamReader):
    """Offsets are numbers of arrival batches; each file is one task's work."""

    def __init__(self, root: str, pattern: str, log: str, names: list[str]):
        self.root, self.pattern, self.log, self.names = root, pattern, log, names

    def _logged(self) -> list[str]:
        """Arrival batches in order; zero-padded names sort by number."""
        store = open_folder(self.log)
        store.create_dir("batches", recursive=True)
        return sorted(f.path for f in store.get_file_info(FileSelector("batches")) if f.path.endswith(".json"))

    def _keys(self, batches: list[str]) -> list[str]:
        store, keys = open_folder(self.log), []
        for path in batches:
            with store.open_input_stream(path) as stored:
                keys += json.loads(stored.read())
        return keys

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        logged = self._logged()
        seen = set(self._keys(logged))
        found = open_folder(self.root).get_file_info(FileSelector("", recursive=True))
        fresh = [f.path for f in found if f.type == FileType.File and f.path not in seen and re.search(self.pattern, f.path)]
        if not fresh:
            return {"batch": len(logged)}
        store, number = open_folder(self.log), len(logged) + 1
        with store.open_output_stream(f"batches/{number:09}.partial") as out:
            out.write(json.dumps(sorted(fresh)).encode())
        store.move(f"batches/{number:09}.partial", f"batches/{number:09}.json")
        return {"batch": number}

    def partitions(self, start: dict, end: dict) -> list[LandedFile]:
        return [LandedFile(key) for key in self._keys(self._logged()[start["batch"] : end["batch"]])]

    def read(self, partition: LandedFile) -> Iterator[pa.RecordBatch]:
        folder = open_folder(self.root)
        columns, groups = row_groups(folder, partition.key)
        if columns != len(self.names):
            raise ValueError(f"{partition.key} has {columns} columns, expected {len(self.names)}")
        for path, group in groups:
            for rows in read_row_group(folder, path, group, self.names):
                yield rows.append_column("source_file", pa.array([partition.key] * len(rows), pa.string()))


class LandedFiles(DataSource):
    """Options: ``path`` (landing root), ``pattern`` (of keys), ``log`` (folder), ``columns`` (a JSON list)."""

    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in [*json.loads(self.options["columns"]), "source_file"]])

    def streamReader(self, schema: StructType) -> LandedFileReader:
        return LandedFileReader(*(self.options[k] for k in ("path", "pattern", "log")), json.loads(self.options["columns"]))

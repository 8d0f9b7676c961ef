"""Landed files opened inside Spark tasks, whatever their names and column types.

Spark's own file sources leave out names that start with '_' or '.', and bind columns by name. Landing
areas hold such names, and files whose columns are renamed or typed. Tasks therefore list folders and
read row groups through Arrow's file systems (local and mounted folders, HDFS, S3, Google and Azure
stores), bind columns by position and turn every value into text.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs

READ_ROWS = 50_000


def open_folder(root: str) -> fs.FileSystem:
    """The file system seen from ``root``: paths are keys relative to it, taken literally."""
    scheme, mark, rest = root.rpartition("://")
    if mark and scheme != "file":
        store, base = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{rest.partition('/')[0]}")
        base = "/".join([base.rstrip("/"), rest.partition("/")[2]])
    else:
        store, base = fs.LocalFileSystem(), "/" + root.removeprefix("file:").lstrip("/")
    return fs.SubTreeFileSystem(base.rstrip("/"), store)


def _number_text(value: float) -> str:
    """Shortest text that reads back as the same number, written out, with a digit after the point."""
    text = repr(value)
    if "e" not in text:
        return "NaN" if text == "nan" else text
    text = format(Decimal(text), "f")
    return text if "." in text else text + ".0"


def as_text(column: pa.Array) -> pa.Array:
    """Values as bronze text: whole numbers in decimal, times as 'YYYY-MM-DD HH:MM:SS', nulls kept."""
    if pa.types.is_dictionary(column.type):
        column = column.dictionary_decode()
    if pa.types.is_floating(column.type):
        coded = column.cast(pa.float64()).dictionary_encode()
        texts = pa.array([_number_text(v) for v in coded.dictionary.to_pylist()], pa.string())
        return texts.take(coded.indices)
    if pa.types.is_timestamp(column.type):
        return pc.strftime(column.cast(pa.timestamp("s"), safe=False), "%Y-%m-%d %H:%M:%S")
    return column.cast(pa.string())


def row_groups(folder: fs.FileSystem, key: str) -> tuple[int, list[tuple[str, int]]]:
    """Number of columns of a landed file, and its row groups as (file, number).

    A key may also name a folder of part files, as Spark writes them.
    """
    found = ds.dataset(key, filesystem=folder, format="parquet")
    return len(found.schema), [(part.path, group.id) for part in found.get_fragments() for group in part.row_groups]


def read_row_group(folder: fs.FileSystem, path: str, group: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row group with its columns named by position, as text."""
    with pq.ParquetFile(path, filesystem=folder) as opened:
        for batch in opened.iter_batches(READ_ROWS, row_groups=[group]):
            yield pa.RecordBatch.from_arrays([as_text(column) for column in batch.columns], names)

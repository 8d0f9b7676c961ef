"""The landing area: listing its keys and picking the files each loader wants.

A key is a file's path relative to the landing root, exactly as stored (spaces, case and
non-ASCII letters kept). Loaders match keys with a regular expression anchored at the first
character; any folder depth matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.session import cut_lineage
from meterline.sources.arrow_files import open_folder

# Key patterns of the two loaders, matched from the key's first character, case-sensitive.
TRIP_PATTERN = r"^trip data/.+\.parquet$"
ZONE_PATTERN = r"^misc/.+\.parquet$"
LOADER_PATTERNS = {"trip": TRIP_PATTERN, "zone": ZONE_PATTERN}

LISTING = T.StructType(
    [
        T.StructField("key", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("last_modified", T.TimestampType(), False),
    ]
)

LISTED = pa.schema(
    [("key", pa.string()), ("size_bytes", pa.int64()), ("last_modified", pa.timestamp("us", "UTC")), ("is_folder", pa.bool_())]
)


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` recursively as (key, size_bytes, last_modified).

    Tasks list the folders of one level side by side, so the number of jobs is the depth of the
    tree, however many files it holds. Names starting with '_' or '.' are kept (Spark's file sources
    hide them).
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = open_folder(root)
        for batch in batches:
            for key in batch["key"].to_pylist():
                found = folder.get_file_info(FileSelector(key))
                rows = [(f.path, f.size or 0, f.mtime, f.type == FileType.Directory) for f in found]
                if rows:
                    columns = zip(zip(*rows, strict=True), (field.type for field in LISTED), strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in columns], schema=LISTED)

    level, files = spark.createDataFrame([("",)], "key string"), spark.createDataFrame([], LISTING)
    while not level.isEmpty():
        tasks = min(level.count(), 4 * spark.sparkContext.defaultParallelism)
        listed = level.repartition(tasks, "key").mapInArrow(
            list_folders, "key string, size_bytes long, last_modified timestamp, is_folder boolean"
        )
        listed = cut_lineage(listed)
        files = files.unionByName(listed.where("not is_folder").drop("is_folder"))
        level = listed.where("is_folder").select("key")
    return files


def match_loaders(listing: DataFrame, patterns: dict[str, str] = LOADER_PATTERNS) -> DataFrame:
    """Keys matching a loader's pattern, with the loader's kind; keys matching none are dropped."""
    kind = None
    for name, pattern in patterns.items():
        test = F.col("key").rlike(pattern)
        kind = F.when(test, F.lit(name)) if kind is None else kind.when(test, F.lit(name))
    return listing.select("key", kind.alias("kind")).where(F.col("kind").isNotNull())


def unrecorded(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidate keys equal (exact text) to no ledger filename."""
    names = ledger.select(F.col("filename").alias("key")).where(F.col("key").isNotNull())
    return candidates.join(names, "key", "left_anti")


def rows_of_files(rows: DataFrame, files: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``source_file`` is a ``key`` of ``files``; with ``left_anti``, the other rows.

    The list has one row a file, so it is sent to where the rows are: none of them is shuffled or sorted.
    """
    return rows.join(F.broadcast(files), rows["source_file"] == files["key"], how)


def file_key(root: str) -> F.Column:
    """The landing key of the row's file, from the scan's file metadata.

    ``_metadata.file_path`` is a URI: the root prefix is removed and percent-escapes decoded
    ('+' is protected first, as it is literal in a URI path).
    """
    path = F.col("_metadata.file_path")
    decoded = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    return F.regexp_replace(decoded, r"^.*?" + _root_marker(root), "")


def _root_marker(root: str) -> str:
    import re

    bare = root.rstrip("/")
    if "://" in bare:
        bare = bare.split("://", 1)[1]
    if bare.startswith("/"):
        bare = bare.lstrip("/")
    return re.escape(bare) + "/"

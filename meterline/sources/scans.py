"""Scans of landed files into staging rows.

Trip and zone files are bound to the staging columns *by position*: a file whose columns are
renamed, or typed instead of text, still lands in the right staging columns. Every value is
stored as text in bronze.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schemas import RAW_ZONE_TEXT, TRIP_COLUMNS, TYPED_TRIPS
from meterline.session import cut_lineage
from meterline.sources.arrow_files import open_folder, read_row_group, row_groups
from meterline.sources.landing import file_key


def scan_positional(
    spark: SparkSession, root: str, keys: DataFrame | list[str], names: list[str], what: str
) -> DataFrame:
    """Read Parquet files at ``root/<key>`` bound by position to ``names``, all as text.

    ``keys`` is a table with a column ``key``, or a list. Tasks read the footers; a file with another
    column count is refused before anything is loaded. Row groups are then dealt to tasks, so a large
    file is read by several. Adds ``source_file``, the key.
    """
    if not isinstance(keys, DataFrame):
        keys = spark.createDataFrame([(key,) for key in keys], "key string")
    width = 4 * spark.sparkContext.defaultParallelism

    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = open_folder(root)
        for batch in batches:
            for key in batch["key"].to_pylist():
                columns, groups = row_groups(folder, key)
                # A file without rows still shows its column count.
                rows = [(key, columns, path, group) for path, group in groups or [(None, None)]]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("key", "columns", "path", "row_group"), row, strict=True)) for row in rows],
                    pa.schema([("key", pa.string()), ("columns", pa.int32()), ("path", pa.string()), ("row_group", pa.int32())]),
                )

    parts = cut_lineage(
        keys.select("key").repartition(width, "key").mapInArrow(footers, "key string, columns int, path string, row_group int")
    )
    refused = parts.where(F.col("columns") != len(names)).first()
    if refused is not None:
        raise ValueError(f"{what} file {root}/{refused['key']} has {refused['columns']} columns, expected {len(names)}")

    def rows_as_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = open_folder(root)
        for batch in batches:
            for part in batch.to_pylist():
                for rows in read_row_group(folder, part["path"], part["row_group"], names):
                    yield rows.append_column("source_file", pa.array([part["key"]] * len(rows), pa.string()))

    out = T.StructType([T.StructField(name, T.StringType()) for name in [*names, "source_file"]])
    present = parts.where("path is not null").repartition(width, "path", "row_group")
    return present.mapInArrow(rows_as_text, out)


def scan_trip_files(spark: SparkSession, root: str, keys: DataFrame | list[str]) -> DataFrame:
    """Trip files bound by position to the 19 bronze text columns, plus ``source_file``."""
    return scan_positional(spark, root, keys, TRIP_COLUMNS, "trip")


def scan_zone_files(spark: SparkSession, root: str, keys: DataFrame | list[str]) -> DataFrame:
    """Zone files bound by position to LocationID, Borough, Zone as text, plus ``source_file``."""
    return scan_positional(spark, root, keys, [f.name for f in RAW_ZONE_TEXT.fields], "zone")


def scan_zone_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_ZONE_TEXT) -> DataFrame:
    """A comma-separated zone lookup with one header line, by default as text; a malformed line fails.

    Fields are kept exactly (blanks, case, 'nan'); an empty unquoted field is NULL and a quoted
    empty field is the empty string.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("columnPruning", False)  # else a read of few columns skips the check of the others
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def scan_typed_csv(spark: SparkSession, root: str, glob: str = "data/yellow*") -> DataFrame:
    """Delimited yellow-trip files with a header into typed staging, plus ``source_file``.

    The header must name the 19 columns and each line must fit the typed schema; a file that
    does not fit fails the load instead of being skipped.
    """
    df = (
        spark.read.schema(TYPED_TRIPS)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("columnPruning", False)  # else a read of few columns skips the check of the others
        .option("enforceSchema", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(f"{root.rstrip('/')}/{glob}")
    )
    return df.withColumn("source_file", file_key(root))

"""The warehouse layout: Parquet folders for the bronze, silver and gold tables.

A warehouse is a root folder; each table lives at ``<root>/<layer>/<table>``. Month-keyed
tables are partitioned by ``month`` so that a report run replaces exactly one partition and
readers prune to the months they ask for. Writes go through Spark's Parquet writer, whose job
commit makes a table's new files visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline import schemas as S
from meterline.functions import file_month
from meterline.session import limit_scans, stamp_statistics

# table name -> (layer, schema, partition column or None)
TABLES: dict[str, tuple[str, T.StructType, str | None]] = {
    "bronze_trips": ("bronze", S.BRONZE_TRIPS, None),
    "bronze_zones": ("bronze", S.BRONZE_ZONES, None),
    "file_ledger": ("bronze", S.FILE_LEDGER, None),
    "held_trip_files": ("bronze", S.HELD_TRIP_FILES, None),
    "typed_trips": ("bronze", S.STAGED_TYPED_TRIPS, None),
    "typed_zones": ("bronze", S.TYPED_ZONES, None),
    "dim_pickup": ("silver", S.LOCATION_DIM, None),
    "dim_dropoff": ("silver", S.LOCATION_DIM, None),
    "zone_history": ("silver", S.ZONE_HISTORY, None),
    "fact_trips": ("silver", S.FACT_TRIPS, "month"),
    "slim_trips": ("silver", S.SLIM_TRIPS, None),
    "top_zones_by_passengers": ("gold", S.ZONE_PASSENGERS, "month"),
    "borough_ride_ranking": ("gold", S.BOROUGH_RIDES, "month"),
    "borough_rank_changes": ("gold", S.RANK_CHANGES, "month"),
    "current_top_boroughs": ("gold", S.CURRENT_TOP, None),
    "top_zones_by_passengers_first_day": ("gold", S.ZONE_PASSENGERS, None),
    "borough_ride_ranking_first_day": ("gold", S.BOROUGH_RIDES, None),
    "borough_rank_changes_first_day": ("gold", S.RANK_CHANGES, None),
    "current_top_boroughs_first_day": ("gold", S.CURRENT_TOP, None),
    "public_trip_counts": ("gold", S.PUBLIC_TRIP_COUNTS, None),
}

# Folders of bronze trips: the month in the landed file's name, so that a file's rows can be replaced
# without touching other months. The folder column isn't part of the table's rows.
FILE_MONTH = "file_month"


def folder_of_file(source_file: str) -> F.Column:
    """The bronze folder that holds a landed file's rows."""
    return F.coalesce(file_month(source_file), F.lit("unknown"))


# Layer-qualified names under which ad-hoc SQL sees the tables.
CATALOG_NAMES = {
    "bronze_trips": "bronze.staging_yellow_trips",
    "bronze_zones": "bronze.staging_lookup_trips",
    "file_ledger": "bronze.processed_files_metadata",
    "held_trip_files": "bronze.held_trip_files",
    "typed_trips": "bronze.typed_yellow_trips",
    "typed_zones": "bronze.typed_zone_lookup",
    "dim_pickup": "silver.dim_pickup",
    "dim_dropoff": "silver.dim_dropoff",
    "zone_history": "silver.zone_history",
    "fact_trips": "silver.fact_trips",
    "slim_trips": "silver.slim_trips",
    "top_zones_by_passengers": "gold.pop_destination_passengers_month",
    "borough_ride_ranking": "gold.pop_destination_rides_month",
    "borough_rank_changes": "gold.popular_rides_full",
    "current_top_boroughs": "gold.cur_popular_dest",
    "top_zones_by_passengers_first_day": "gold.top_zones_by_passengers_first_day",
    "borough_ride_ranking_first_day": "gold.borough_ride_ranking_first_day",
    "borough_rank_changes_first_day": "gold.borough_rank_changes_first_day",
    "current_top_boroughs_first_day": "gold.current_top_boroughs_first_day",
    "public_trip_counts": "gold.public_trip_counts",
}


class Warehouse:
    """Path-addressed Parquet tables with create, read, append and replace operations."""

    def __init__(self, spark: SparkSession, root: str, external: dict[str, str] | None = None):
        """``external`` maps table names to folders or files read in place (read-only), e.g. a
        bronze layer that another system already stages."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.external = dict(external or {})
        limit_scans(spark)

    # ---------------------------------------------------------------- layout

    def path(self, name: str) -> str:
        if name in self.external:
            return self.external[name]
        layer = TABLES[name][0]
        return f"{self.root}/{layer}/{name}"

    def schema(self, name: str) -> T.StructType:
        return TABLES[name][1]

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(self.path(name))
        return bool(fs.exists(p))

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schema(name))

    def create(self, name: str) -> bool:
        """Create the table empty if it is absent; existing data is kept. True if created."""
        if self.exists(name):
            return False
        self._write(self.empty(name), name, "overwrite")
        return True

    def create_all(self) -> list[str]:
        """Create every missing table of the three layers; returns the names created."""
        return [n for n in TABLES if n not in self.external and self.create(n)]

    def reset_all(self) -> None:
        """Recreate every table empty: each folder is overwritten by an empty write."""
        for name in TABLES:
            if name in self.external:
                continue
            self._write(self.empty(name), name, "overwrite")

    # ---------------------------------------------------------------- reads and writes

    def read(self, name: str) -> DataFrame:
        """The table's rows; a table not created yet reads as empty."""
        if name not in self.external and not self.exists(name):
            return self.empty(name)
        if name == "bronze_trips" and name not in self.external:
            return self.read_by_file_month().drop(FILE_MONTH)
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name))

    def read_by_file_month(self) -> DataFrame:
        """Bronze trips with the folder column, for jobs that replace single months of files."""
        schema = T.StructType([*self.schema("bronze_trips").fields, T.StructField(FILE_MONTH, T.StringType())])
        return self.spark.read.schema(schema).parquet(self.path("bronze_trips"))

    def read_folders_of(self, files: DataFrame) -> DataFrame:
        """Bronze trips, with the folder column, of the folders that can hold ``files`` (column ``key``).

        Other files' rows in these folders are among them; no other folder is read.
        """
        folders = [r[0] for r in files.select(folder_of_file("key")).distinct().collect()]  # labels
        return self.read_by_file_month().where(F.col(FILE_MONTH).isin(folders))

    def _write(self, df: DataFrame, name: str, mode: str) -> None:
        if name in self.external:
            raise ValueError(f"{name} is read in place and cannot be written")
        cols = [f.name for f in self.schema(name).fields]
        part, rows = TABLES[name][2], df.select(*cols)
        if name == "bronze_trips":
            part, rows = FILE_MONTH, rows.withColumn(FILE_MONTH, folder_of_file("source_file"))
        writer = rows.write.mode(mode)
        if part:
            writer = writer.partitionBy(part)
        with stamp_statistics(self.spark):
            writer.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        self._write(df, name, "append")

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the whole table. ``df`` must not read the table it replaces."""
        self._write(df, name, "overwrite")

    def replace_partition(self, name: str, value: str, df: DataFrame) -> None:
        """Replace one partition with ``df``'s rows; no rows leaves the partition empty."""
        part = TABLES[name][2]
        cols = [f.name for f in self.schema(name).fields if f.name != part]
        df.where(F.col(part) == value).select(*cols).write.mode("overwrite").parquet(
            f"{self.path(name)}/{part}={value}"
        )

    # Input tables that warehouse tables stand in for, when queries run over a warehouse.
    INPUT_TABLES = {
        "raw_trips": "bronze_trips",
        "raw_zones": "bronze_zones",
        "file_ledger": "file_ledger",
    }

    def read_input(self, name: str) -> DataFrame:
        """The warehouse table that holds the rows of input table ``name``."""
        if name not in self.INPUT_TABLES:
            raise KeyError(f"a warehouse holds no {name} table")
        return self.read(self.INPUT_TABLES[name])

    def read_partition(self, name: str, value: str) -> DataFrame:
        part = TABLES[name][2]
        return self.read(name).where(F.col(part) == value)

    def row_counts(self) -> DataFrame:
        """One row per table: table_name and its row count."""
        parts = [
            self.read(n).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(n).alias("table_name"), "rows"
            )
            for n in TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ---------------------------------------------------------------- catalog

    def register(self) -> None:
        """Expose every table to SQL under its layer-qualified name (external Parquet tables)."""
        for layer in ("bronze", "silver", "gold"):
            # The layer's namespace lives in the warehouse, not in the session's default folder.
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
        for name, (_, schema, part) in TABLES.items():
            qualified = CATALOG_NAMES[name]
            if self.spark.catalog.tableExists(qualified):
                kind = self.spark.catalog.getTable(qualified).tableType
                self.spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {qualified}")
            if name in self.external:
                self.spark.sql(
                    f"CREATE VIEW {qualified} AS SELECT * FROM parquet.`{self.path(name)}`"
                )
                continue
            self.create(name)
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            if name == "bronze_trips":
                ddl, part = f"{ddl}, {FILE_MONTH} string", FILE_MONTH
            partitioned = f" PARTITIONED BY ({part})" if part else ""
            self.spark.sql(
                f"CREATE TABLE {qualified} ({ddl}) USING parquet{partitioned} "
                f"LOCATION '{self.path(name)}'"
            )
            if part:
                self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")

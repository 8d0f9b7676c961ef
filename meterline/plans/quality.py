"""Data-quality and lineage checks over staged trips, zones, the ledger and the landing listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline.functions import as_double, as_wallclock, file_month, integer_key, is_missing
from meterline.plans.fact import bronze_trips
from meterline.schemas import TRIP_COLUMNS
from meterline.session import read_table, scratch_path, use_utc
from meterline.sources.landing import match_loaders, unrecorded
from meterline.warehouse.ingest import files_missing_from_ledger

SPAN_FIRST_DAY = "2023-01-01"
SPAN_LAST_DAY = "2024-12-31"


# ---------------------------------------------------------------- per-file checks


def outside_file_month() -> F.Column:
    """Whether a trip's pickup month differs from the month in its file's name."""
    pickup = F.col("tpep_pickup_datetime")
    return ~is_missing(pickup) & (F.substring(pickup, 1, 7) != file_month("source_file"))


def file_quality(bronze: DataFrame) -> DataFrame:
    """Per source file: counts of missing, inconsistent and misplaced values."""
    pu_text, do_text = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    both_times = ~is_missing(pu_text) & ~is_missing(do_text)
    total = as_double("total_amount")

    def n(cond):
        return F.count_if(cond).cast("long")

    return bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        n(is_missing("tpep_pickup_datetime")).alias("missing_pickup"),
        n(is_missing("tpep_dropoff_datetime")).alias("missing_dropoff"),
        n(is_missing("passenger_count")).alias("missing_passengers"),
        n(is_missing("trip_distance")).alias("missing_distance"),
        n(is_missing("PULocationID")).alias("missing_pickup_zone"),
        n(both_times & (as_wallclock(do_text) < as_wallclock(pu_text))).alias(
            "dropoff_before_pickup"
        ),
        n(total.isNotNull() & (total < 0)).alias("negative_total"),
        n(outside_file_month()).alias("outside_file_month"),
    )


def trip_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed trip file, counts of missing, inconsistent and misplaced values."""
    return file_quality(bronze_trips(spark, tables_dir))


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Trips whose pickup month is earlier than the month named by their file, by both months."""
    pu = F.col("tpep_pickup_datetime")
    rows = bronze.where(~is_missing(pu)).select(
        file_month("source_file").alias("file_month"), F.substring(pu, 1, 7).alias("pickup_month")
    )
    return (
        rows.where(F.col("pickup_month") < F.col("file_month"))
        .groupBy("file_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def late_trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count trips that arrived in a later month's file than their pickup month."""
    return late_arrivals(bronze_trips(spark, tables_dir))


# ---------------------------------------------------------------- quarantine


def quarantine_reason() -> F.Column:
    """The first reason that makes a bronze trip row bad, or NULL for a good row."""
    pu, do = as_wallclock("tpep_pickup_datetime"), as_wallclock("tpep_dropoff_datetime")
    pu_day = pu.cast("date")
    return (
        F.when(is_missing("tpep_pickup_datetime"), "missing_pickup")
        .when(is_missing("tpep_dropoff_datetime"), "missing_dropoff")
        .when(do < pu, "dropoff_before_pickup")
        .when(
            (pu_day < F.lit(SPAN_FIRST_DAY).cast("date"))
            | (pu_day > F.lit(SPAN_LAST_DAY).cast("date")),
            "pickup_out_of_span",
        )
        .when(is_missing("PULocationID") | is_missing("DOLocationID"), "missing_location")
    )


def split_quarantine(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a ``reason``); together they are exactly the input rows."""
    tagged = bronze.withColumn("reason", quarantine_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def write_quarantine(bronze: DataFrame, path: str) -> tuple[str, str]:
    """Write good rows and bad rows (with their reason) in one pass over bronze.

    The output is partitioned by ``quarantined``: ``<path>/quarantined=false`` is the clean
    table and ``<path>/quarantined=true`` the quarantine. Returns both folders.
    """
    reason = quarantine_reason()
    tagged = bronze.withColumn("reason", reason).withColumn("quarantined", reason.isNotNull())
    tagged.write.mode("overwrite").partitionBy("quarantined").parquet(path)
    return f"{path}/quarantined=false", f"{path}/quarantined=true"


def quarantine_bad_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write good and bad bronze trips apart; returns the rows held back, with the first reason that applies."""
    bronze = bronze_trips(spark, tables_dir)
    path = scratch_path(spark, "quarantine")
    write_quarantine(bronze, path)
    # The schema is given, as a table without any rows has no files to take it from.
    schema = StructType(bronze.schema.fields).add("reason", "string").add("quarantined", "boolean")
    return spark.read.schema(schema).parquet(path).where("quarantined").select(
        "source_file",
        "load_timestamp",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "DOLocationID",
        "reason",
    )


# ---------------------------------------------------------------- repeats and re-staging


def distinct_records(bronze: DataFrame) -> DataFrame:
    """One row per distinct trip record (19 columns and source file, NULL equal to NULL).

    The load stamp is not part of a record, so a file staged twice yields its records once.
    Copies collapse in the partial aggregate before the shuffle.
    """
    return bronze.groupBy(*TRIP_COLUMNS, "source_file").agg(
        F.min("load_timestamp").alias("first_load_timestamp"),
        F.count(F.lit(1)).alias("copies"),
    )


def dedupe_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse repeated bronze trip rows, re-staged files included, into distinct records."""
    return distinct_records(bronze_trips(spark, tables_dir))


def staging_summary(bronze: DataFrame) -> DataFrame:
    """Per source file: its latest staging stamp, rows of that staging and rows it replaces."""
    per_staging = bronze.groupBy("source_file", "load_timestamp").agg(
        F.count(F.lit(1)).alias("n")
    )
    latest = per_staging.withColumn(
        "_latest", F.max("load_timestamp").over(Window.partitionBy("source_file"))
    )
    return latest.groupBy("source_file").agg(
        F.max("_latest").alias("load_timestamp"),
        F.sum(F.when(F.col("load_timestamp") == F.col("_latest"), F.col("n")).otherwise(0))
        .cast("long")
        .alias("rows"),
        F.sum(F.when(F.col("load_timestamp") < F.col("_latest"), F.col("n")).otherwise(0))
        .cast("long")
        .alias("replaced_rows"),
    )


def latest_stagings(bronze: DataFrame) -> DataFrame:
    """Bronze rows of each file's latest staging only (earlier stagings are superseded)."""
    latest = bronze.groupBy("source_file").agg(F.max("load_timestamp").alias("_latest"))
    return bronze.join(
        latest,
        (bronze["source_file"] == latest["source_file"])
        & (bronze["load_timestamp"] == latest["_latest"]),
        "left_semi",
    )


def replace_restaged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert by file: per file, the kept latest staging and the rows it replaces."""
    return staging_summary(bronze_trips(spark, tables_dir))


# ---------------------------------------------------------------- ledger and reconciliation


def repair_file_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files missing from the ledger, with their bronze row count and first stamp."""
    use_utc(spark)
    return files_missing_from_ledger(
        read_table(spark, tables_dir, "raw_trips"), read_table(spark, tables_dir, "file_ledger")
    )


def ledger_issues(bronze: DataFrame, ledger: DataFrame, listing: DataFrame) -> DataFrame:
    """(filename, issue) for unrecorded, not_listed, staged_twice and recorded_twice files."""
    files = bronze.groupBy(F.col("source_file").alias("filename")).agg(
        F.countDistinct("load_timestamp").alias("_stagings")
    )
    names = ledger.select("filename").where(F.col("filename").isNotNull())
    unrec = files.join(names, "filename", "left_anti").select("filename", F.lit("unrecorded").alias("issue"))
    keys = listing.select(F.col("key").alias("filename"))
    not_listed = names.join(keys, "filename", "left_anti").select(
        "filename", F.lit("not_listed").alias("issue")
    )
    twice = files.where(F.col("_stagings") > 1).select(
        "filename", F.lit("staged_twice").alias("issue")
    )
    recorded = (
        names.groupBy("filename")
        .count()
        .where(F.col("count") > 1)
        .select("filename", F.lit("recorded_twice").alias("issue"))
    )
    return unrec.unionByName(not_listed).unionByName(twice).unionByName(recorded).distinct()


def ledger_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the ledger with bronze and the landing listing."""
    use_utc(spark)
    return ledger_issues(
        read_table(spark, tables_dir, "raw_trips"),
        read_table(spark, tables_dir, "file_ledger"),
        read_table(spark, tables_dir, "landing_files"),
    )


def reconcile(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """Per bronze load stamp: bronze rows, fact rows with that stamp and whether they match."""
    b = bronze.groupBy("load_timestamp").agg(F.count(F.lit(1)).alias("bronze_rows"))
    f = fact.groupBy(F.col("load_timestamp").alias("_ts")).agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = b.join(f, b["load_timestamp"] == f["_ts"], "left")
    fact_rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long")
    return joined.select(
        "load_timestamp",
        "bronze_rows",
        fact_rows.alias("fact_rows"),
        (F.col("bronze_rows") == fact_rows).alias("matched"),
    )


def assert_reconciled(report: DataFrame) -> DataFrame:
    """Fail when any load stamp is unmatched; otherwise return the report."""
    bad = report.where(~F.col("matched")).limit(5).collect()
    if bad:
        raise RuntimeError(f"bronze and fact disagree for load stamps: {[r['load_timestamp'] for r in bad]}")
    return report


# ---------------------------------------------------------------- landing files


def discover_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing keys the trip and zone loaders would pick up, with the loader's kind."""
    return match_loaders(read_table(spark, tables_dir, "landing_files"))


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader-matched landing keys that the ledger does not record yet."""
    return unrecorded(discover_files(spark, tables_dir), read_table(spark, tables_dir, "file_ledger"))


# ---------------------------------------------------------------- versioned zones


def zone_versions(bronze_zones: DataFrame) -> DataFrame:
    """Every change of a location's (Borough, Zone) with its validity period.

    Per integer key, rows in (load_timestamp, Borough, Zone) order, nulls first; a row opens a
    version when its names differ (NULL equal to NULL) from the previous row's. ``valid_to`` is
    the next version's ``valid_from``.
    """
    keyed = bronze_zones.select(
        integer_key("LocationID").alias("LocationID"), "Borough", "Zone", "load_timestamp"
    ).where(F.col("LocationID").isNotNull())
    order = Window.partitionBy("LocationID").orderBy(
        F.col("load_timestamp").asc_nulls_first(),
        F.col("Borough").asc_nulls_first(),
        F.col("Zone").asc_nulls_first(),
    )
    prev_b, prev_z = F.lag("Borough").over(order), F.lag("Zone").over(order)
    first = F.row_number().over(order) == 1
    opened = keyed.withColumn(
        "_opens", first | ~(F.col("Borough").eqNullSafe(prev_b) & F.col("Zone").eqNullSafe(prev_z))
    ).where("_opens")
    versions = opened.select(
        "LocationID", "Borough", "Zone", F.col("load_timestamp").alias("valid_from")
    )
    nxt = Window.partitionBy("LocationID").orderBy(
        F.col("valid_from").asc_nulls_first(),
        F.col("Borough").asc_nulls_first(),
        F.col("Zone").asc_nulls_first(),
    )
    return versions.withColumn("valid_to", F.lead("valid_from").over(nxt)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def merge_zone_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a new batch of staged zone rows (stamped after the history) into the versions.

    Current versions re-enter the versioning as rows at their ``valid_from``, so a changed name
    closes them and opens a new version; closed versions are kept as they are.
    """
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current")).select(
        F.col("LocationID").cast("string").alias("LocationID"),
        "Borough",
        "Zone",
        F.col("valid_from").alias("load_timestamp"),
    )
    fresh = batch.select("LocationID", "Borough", "Zone", "load_timestamp")
    return closed.unionByName(zone_versions(current.unionByName(fresh)))


# ---------------------------------------------------------------- the same checks in SQL

_FILE_MONTH_SQL = (
    "CASE WHEN strpos(source_file, 'yellow_tripdata_') > 0 "
    "THEN substr(source_file, strpos(source_file, 'yellow_tripdata_') + 16, 7) END"
)


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} = 'nan')"


TRIP_QUALITY_BY_FILE_SQL = f"""
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE {_missing_sql('tpep_pickup_datetime')}) AS BIGINT) AS missing_pickup,
  CAST(COUNT(*) FILTER (WHERE {_missing_sql('tpep_dropoff_datetime')}) AS BIGINT) AS missing_dropoff,
  CAST(COUNT(*) FILTER (WHERE {_missing_sql('passenger_count')}) AS BIGINT) AS missing_passengers,
  CAST(COUNT(*) FILTER (WHERE {_missing_sql('trip_distance')}) AS BIGINT) AS missing_distance,
  CAST(COUNT(*) FILTER (WHERE {_missing_sql('PULocationID')}) AS BIGINT) AS missing_pickup_zone,
  CAST(COUNT(*) FILTER (WHERE NOT {_missing_sql('tpep_pickup_datetime')}
        AND NOT {_missing_sql('tpep_dropoff_datetime')}
        AND TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) < TRY_CAST(tpep_pickup_datetime AS TIMESTAMP))
       AS BIGINT) AS dropoff_before_pickup,
  CAST(COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(total_amount, 'nan') AS DOUBLE) < 0) AS BIGINT) AS negative_total,
  CAST(COUNT(*) FILTER (WHERE NOT {_missing_sql('tpep_pickup_datetime')}
        AND substr(tpep_pickup_datetime, 1, 7) <> {_FILE_MONTH_SQL}) AS BIGINT) AS outside_file_month
FROM raw_trips GROUP BY source_file"""

LATE_TRIPS_BY_MONTH_SQL = f"""
SELECT file_month, pickup_month, CAST(COUNT(*) AS BIGINT) AS trips FROM (
  SELECT {_FILE_MONTH_SQL} AS file_month, substr(tpep_pickup_datetime, 1, 7) AS pickup_month
  FROM raw_trips WHERE NOT {_missing_sql('tpep_pickup_datetime')})
WHERE pickup_month < file_month GROUP BY 1, 2"""

QUARANTINE_BAD_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT source_file, load_timestamp, tpep_pickup_datetime, tpep_dropoff_datetime,
         PULocationID, DOLocationID,
    CASE WHEN {_missing_sql('tpep_pickup_datetime')} THEN 'missing_pickup'
         WHEN {_missing_sql('tpep_dropoff_datetime')} THEN 'missing_dropoff'
         WHEN TRY_CAST(tpep_dropoff_datetime AS TIMESTAMP) < TRY_CAST(tpep_pickup_datetime AS TIMESTAMP)
           THEN 'dropoff_before_pickup'
         WHEN CAST(TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS DATE) < DATE '{SPAN_FIRST_DAY}'
           OR CAST(TRY_CAST(tpep_pickup_datetime AS TIMESTAMP) AS DATE) > DATE '{SPAN_LAST_DAY}'
           THEN 'pickup_out_of_span'
         WHEN {_missing_sql('PULocationID')} OR {_missing_sql('DOLocationID')} THEN 'missing_location'
    END AS reason
  FROM raw_trips) WHERE reason IS NOT NULL"""

_RECORD_COLS_SQL = ", ".join(TRIP_COLUMNS + ["source_file"])

DEDUPE_RAW_TRIPS_SQL = f"""
SELECT {_RECORD_COLS_SQL}, MIN(load_timestamp) AS first_load_timestamp,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM raw_trips GROUP BY ALL"""

REPLACE_RESTAGED_FILES_SQL = """
WITH s AS (SELECT source_file, load_timestamp, COUNT(*) AS n FROM raw_trips GROUP BY 1, 2),
l AS (SELECT source_file, MAX(load_timestamp) AS latest FROM raw_trips GROUP BY 1)
SELECT s.source_file, l.latest AS load_timestamp,
       CAST(SUM(CASE WHEN s.load_timestamp = l.latest THEN n ELSE 0 END) AS BIGINT) AS rows,
       CAST(SUM(CASE WHEN s.load_timestamp < l.latest THEN n ELSE 0 END) AS BIGINT) AS replaced_rows
FROM s JOIN l USING (source_file) GROUP BY s.source_file, l.latest"""

REPAIR_FILE_LEDGER_SQL = """
SELECT source_file AS filename, CAST(COUNT(*) AS BIGINT) AS rows, MIN(load_timestamp) AS first_loaded
FROM raw_trips WHERE source_file NOT IN (SELECT filename FROM file_ledger) GROUP BY 1"""

LEDGER_CONSISTENCY_SQL = """
SELECT DISTINCT filename, issue FROM (
  SELECT DISTINCT source_file AS filename, 'unrecorded' AS issue FROM raw_trips
  WHERE source_file NOT IN (SELECT filename FROM file_ledger)
  UNION ALL
  SELECT filename, 'not_listed' FROM file_ledger WHERE filename NOT IN (SELECT key FROM landing_files)
  UNION ALL
  SELECT source_file, 'staged_twice' FROM raw_trips GROUP BY 1 HAVING COUNT(DISTINCT load_timestamp) > 1
  UNION ALL
  SELECT filename, 'recorded_twice' FROM file_ledger GROUP BY 1 HAVING COUNT(*) > 1)"""

DISCOVER_FILES_SQL = """
SELECT key, CASE WHEN regexp_matches(key, '^trip data/.+\\.parquet$') THEN 'trip' ELSE 'zone' END AS kind
FROM landing_files
WHERE regexp_matches(key, '^trip data/.+\\.parquet$') OR regexp_matches(key, '^misc/.+\\.parquet$')"""

PENDING_FILES_SQL = f"""
SELECT * FROM ({DISCOVER_FILES_SQL}) WHERE key NOT IN (SELECT filename FROM file_ledger)"""

ZONE_HISTORY_SCD2_SQL = """
WITH k AS (
  SELECT CAST(trim(LocationID) AS INTEGER) AS LocationID, Borough, Zone, load_timestamp
  FROM raw_zones WHERE regexp_full_match(trim(LocationID), '[+-]?[0-9]+')),
o AS (
  SELECT *, row_number() OVER w AS rn, lag(Borough) OVER w AS pb, lag(Zone) OVER w AS pz
  FROM k WINDOW w AS (PARTITION BY LocationID ORDER BY load_timestamp NULLS FIRST,
                      Borough NULLS FIRST, Zone NULLS FIRST)),
v AS (
  SELECT LocationID, Borough, Zone, load_timestamp AS valid_from FROM o
  WHERE rn = 1 OR NOT (Borough IS NOT DISTINCT FROM pb AND Zone IS NOT DISTINCT FROM pz))
SELECT LocationID, Borough, Zone, valid_from,
       lead(valid_from) OVER (PARTITION BY LocationID ORDER BY valid_from NULLS FIRST,
                              Borough NULLS FIRST, Zone NULLS FIRST) AS valid_to,
       lead(valid_from) OVER (PARTITION BY LocationID ORDER BY valid_from NULLS FIRST,
                              Borough NULLS FIRST, Zone NULLS FIRST) IS NULL AS is_current
FROM v"""

"""Location dimension and the joins that name both ends of a trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions import integer_key


def location_dimension(bronze_zones: DataFrame) -> DataFrame:
    """One row per integer location id from staged zone rows; the first-loaded row wins.

    The key is the trimmed ``LocationID`` read as a base-10 integer; NULL and non-integer keys
    are skipped. Among rows with the same key, the row earliest by (load_timestamp, Borough,
    Zone), nulls first, is kept with its values exactly as stored. ``min`` over a struct is a
    partial aggregate, so a key repeated many times never gathers its rows in one task.
    """
    keyed = bronze_zones.select(
        integer_key("LocationID").alias("LocationID"),
        F.struct("load_timestamp", "Borough", "Zone").alias("first"),
    ).where(F.col("LocationID").isNotNull())
    return keyed.groupBy("LocationID").agg(F.min("first").alias("first")).select(
        "LocationID", "first.Borough", "first.Zone", "first.load_timestamp"
    )


def new_dimension_rows(existing: DataFrame, bronze_zones: DataFrame) -> DataFrame:
    """Rows of :func:`location_dimension` whose key the existing dimension lacks.

    Existing keys are never updated, so loading bronze in several batches gives the same rows
    as loading it at once.
    """
    return location_dimension(bronze_zones).join(
        existing.select("LocationID").where(F.col("LocationID").isNotNull()),
        "LocationID",
        "left_anti",
    )


def name_routes(
    routes: DataFrame,
    pickup_dim: DataFrame,
    dropoff_dim: DataFrame,
    attribute: str,
    pickup_id: str = "PULocationID",
    dropoff_id: str = "DOLocationID",
) -> DataFrame:
    """Left-join both location roles and add ``pick_up`` / ``drop_off`` names.

    ``attribute`` is the dimension column to use (``Zone`` or ``Borough``). Ids without a
    dimension row, 0 included, get NULL names. The dimensions are small lookups, so the planner
    broadcasts them when their estimated size is under the broadcast threshold and falls back to
    a shuffled join otherwise; callers aggregate trips by id first so the join sees routes, not
    trips.
    """
    pu = pickup_dim.select(
        F.col("LocationID").alias("_pu_key"), F.col(attribute).alias("pick_up")
    )
    do = dropoff_dim.select(
        F.col("LocationID").alias("_do_key"), F.col(attribute).alias("drop_off")
    )
    return (
        routes.join(pu, routes[pickup_id] == pu["_pu_key"], "left")
        .join(do, F.col(dropoff_id) == do["_do_key"], "left")
        .drop("_pu_key", "_do_key")
    )

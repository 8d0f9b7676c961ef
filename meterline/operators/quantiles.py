"""Exact continuous quantiles computed without gathering a group in one task.

Spark's ``percentile`` aggregate keeps a count per distinct value and merges all of a group's
counts in a single task. Here the (group, value, count) table is range-partitioned instead, so
each task holds one slice of the sorted values; per-slice totals (one row per slice) give every
slice its starting position, and a running sum inside the slice gives each value its position
range. The values at the wanted positions are then picked and interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.session import cut_lineage



def _window(cols: Sequence[str]):
    return Window.partitionBy(*cols) if cols else Window.partitionBy()


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    slices: int | None = None,
    moments: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group of ``by`` with a column per probability in ``probs``.

    Quantile p is continuous: with the group's n non-null values sorted, h = p(n-1), and the
    result interpolates linearly between the values at zero-based positions floor(h) and ceil(h).
    Groups are compared null-safely (a NULL key is its own group). Groups without values have
    no row. The result (one row per group) is computed when the function is called.

    ``moments``, five column names, adds the group's count, mean, sample standard deviation
    (NULL below two values), minimum and maximum, computed from the same (value, count) table
    (two passes over it: the mean, then squared deviations), so the input is scanned once.
    """
    spark = df.sparkSession
    if not by:
        # One group: a constant key keeps every join below an equi-join.
        df, by, whole = df.withColumn("_all", F.lit(1)), ["_all"], True
    else:
        whole = False
    keys = [f"_g{i}" for i in range(len(by))]
    slices = slices or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    counts = (
        df.where(F.col(value).isNotNull())
        .select(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(value).cast("double").alias("_v"))
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        # Kept for the range sampling, the slicing and the moments: the input is scanned once.
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Slice ids come from range bounds sampled once per execution; persisting the sliced table
    # makes both of its consumers read one layout. A lost block is recomputed through the same
    # shuffle dependency, so rows land in the same slices again.
    ranged = (
        counts.repartitionByRange(slices, *[F.col(k).asc_nulls_first() for k in keys], "_v")
        .withColumn("_s", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    per_slice = ranged.groupBy(*keys, "_s").agg(F.sum("_c").alias("_sc"))
    offsets = per_slice.select(
        *[F.col(k).alias("_o" + k) for k in keys],
        F.col("_s").alias("_os"),
        (F.sum("_sc").over(_window(keys).orderBy("_s")) - F.col("_sc")).alias("_off"),
        F.sum("_sc").over(_window(keys)).alias("_n"),
    )
    cond = [F.col("_s") == F.col("_os")] + [F.col(k).eqNullSafe(F.col("_o" + k)) for k in keys]
    joined = ranged.join(offsets, cond).select(*keys, "_s", "_v", "_c", "_off", "_n")
    within = (
        Window.partitionBy("_s", *keys)
        .orderBy("_v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = joined.withColumn("_end", F.col("_off") + F.sum("_c").over(within)).withColumn(
        "_start", F.col("_end") - F.col("_c")
    )

    targets = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        targets.append(F.struct(F.lit(2 * i).alias("t"), F.floor(h).alias("k")))
        targets.append(F.struct(F.lit(2 * i + 1).alias("t"), F.ceil(h).alias("k")))
    hits = placed.select(
        *keys,
        "_n",
        "_v",
        F.explode(
            F.filter(
                F.array(*targets),
                lambda s: (s["k"] >= F.col("_start")) & (s["k"] < F.col("_end")),
            )
        ).alias("_hit"),
    )
    picked = hits.groupBy(*keys, "_n").agg(
        *[
            F.max(F.when(F.col("_hit.t") == j, F.col("_v"))).alias(f"_t{j}")
            for j in range(2 * len(probs))
        ]
    )
    outs = []
    for i, (p, name) in enumerate(zip(probs, names)):
        h = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.col(f"_t{2 * i}"), F.col(f"_t{2 * i + 1}")
        outs.append((lo + (hi - lo) * (h - F.floor(h))).alias(name))
    answer = picked.select(*keys, *outs)
    if moments:
        answer = answer.join(_moments(counts, keys, moments), _null_safe(keys, "_m"), "left").drop(
            *["_m" + k for k in keys]
        )
    # The answer is one row per group: materialise it, then release the persisted tables.
    result = cut_lineage(
        answer.select(*[F.col(k).alias(c) for k, c in zip(keys, by)], *names, *(moments or []))
    )
    if whole:
        result = result.drop("_all")
    ranged.unpersist()
    counts.unpersist()
    return result


def _null_safe(keys: Sequence[str], prefix: str) -> list[F.Column]:
    return [F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys]


def _moments(counts: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per group from (v, c) rows."""
    n_name, mean_name, sd_name, min_name, max_name = names
    first = counts.groupBy(*keys).agg(
        F.sum("_c").alias("_n"),
        (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("_mean"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    means = first.select(*[F.col(k).alias("_a" + k) for k in keys], F.col("_mean").alias("_amean"))
    spread = (
        counts.join(means, _null_safe(keys, "_a"))
        .groupBy(*keys)
        .agg(F.sum(F.col("_c") * (F.col("_v") - F.col("_amean")) ** 2).alias("_ss"))
        .select(*[F.col(k).alias("_b" + k) for k in keys], "_ss")
    )
    out = first.join(spread, _null_safe(keys, "_b"), "left")
    sd = F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - 1)))
    return out.select(
        *[F.col(k).alias("_m" + k) for k in keys],
        F.col("_n").alias(n_name),
        F.col("_mean").alias(mean_name),
        sd.alias(sd_name),
        F.col("_min").alias(min_name),
        F.col("_max").alias(max_name),
    )

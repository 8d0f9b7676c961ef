"""Mixing sources to target weights by Pareto order sampling, in DataFrame expressions alone.

Sources get word targets by weight, each at most a fixed number of times its own size; what a full
source cannot take is shared among the others by weight. A source whose target is r times its size
takes every document floor(r) times for certain. The rest is an unequal-probability sample: a
document of the source's mean length has the remaining fraction of r as its inclusion chance, and the
odds of others grow with the square root of their length, as long documents are rarer and hold more
connected text. A document's rank is the odds of a random number divided by its inclusion odds, and
the lowest ranks enter until the words are reached.

The cut in the ranks is found from a histogram of words by rank and a closer look at the one bin
that holds it, so no source is ever sorted as a whole, whatever its share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import cut_lineage, read_table

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
SEED = 2024
#: Largest table of sources, in bytes, that is sent to every executor.
BROADCAST_BYTES = 32 << 20
#: Parts that each source's rows are dealt to when the table of sources is larger.
PARTS = 64


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A non-null key that keeps a null source apart from every named one."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def random_number(*columns: str) -> Column:
    """A number between 0 and 1 that depends on the values alone, so reruns agree."""
    return (F.pmod(F.xxhash64(F.lit(SEED), *columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def text_length(text: Column) -> Column:
    """Bytes of a text, at least 1: what the inclusion odds follow."""
    return F.greatest(F.coalesce(F.octet_length(text), F.lit(0)), F.lit(1))


def rank(random: Column, chance: Column, relative_length: Column) -> Column:
    """Pareto rank squeezed into 0 to 1: odds of the random number over the document's inclusion odds.

    Null for a chance of 0. Spark may compute it for such rows even where a condition excludes them.
    """
    odds = F.try_divide(random / (1 - random), chance / (1 - chance) * F.sqrt(relative_length))
    return odds / (1 + odds)


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Word targets of sources that share the total size by weight, none above ``most`` times its own.

    ``sizes`` has one row per source: key, source, source_size. In code-point order, null last, the
    weights are 1, 2, 3 and again. Sources are filled from the least room per weight upwards: the
    full ones are those whose room is below their share of what is then left.
    """
    ordered = sizes.withColumn(
        "weight", F.pmod(F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1, F.lit(3)) + 1
    ).withColumn("room", most * F.col("source_size"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "key")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    level = ordered.withColumn("level", left / weight_left).withColumn(
        "is_open", F.col("level") * F.col("weight") <= F.col("room")
    )
    level = level.withColumn("open_level", F.min(F.when(F.col("is_open"), F.struct(F.col("room") / F.col("weight"), "key", "level"))).over(everything)["level"])
    target = F.least("room", F.col("open_level") * F.col("weight"))
    return level.select("key", "source_size", F.coalesce(target, F.col("room")).cast("double").alias("target"))


def join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to each row what ``sources`` holds for its key; rows need ``random``, a number of their own.

    A small table of sources goes to every executor, so that the rows stay where they are. A larger
    one is joined by key and part, so that no task gets all rows of a source.
    """
    size = sources.agg(F.sum(F.octet_length("key") + 100)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        return rows.join(F.broadcast(sources), "key")
    part = F.pmod(F.hash("random"), F.lit(PARTS)).alias("part")
    spread = sources.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    return rows.select("*", part).join(spread, ["key", "part"]).drop("part")


def mixing_plan(sized: DataFrame, most: float = 3.0) -> DataFrame:
    """Per source: certain copies of each document, inclusion chance of one more, and the rank it needs.

    ``sized`` has key, source, size, length and random, one row per document. The plan also holds each
    source's mean_length.
    """
    totals = cut_lineage(
        sized.groupBy("key").agg(
            F.first("source").alias("source"), F.sum("size").alias("source_size"), F.avg("length").alias("mean_length")
        )
    )
    targets = source_targets(totals, most).join(totals.select("key", "mean_length"), "key")
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    plan = targets.withColumn("copies", F.floor(ratio + 1e-12).cast("int")).withColumn(
        "chance", F.greatest(ratio - F.col("copies"), F.lit(0.0))
    )
    plan = cut_lineage(plan.withColumn("wanted", F.col("chance") * F.col("source_size")))
    ranked = join_sources(sized, plan.where("chance > 0")).withColumn("rank", _rank())
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * BINS))
    so_far = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = ranked.groupBy("key", "bin").agg(F.sum("size").alias("words"))
    bins = bins.withColumn("reached", F.sum("words").over(so_far)).join(plan.select("key", "wanted"), "key")
    last = cut_lineage(
        bins.where("reached >= wanted").groupBy("key").agg(F.min(F.struct("bin", F.expr("reached - words as before"))).alias("last"))
    )
    within = Window.partitionBy("key").orderBy("rank")
    close = join_sources(ranked, last).where("bin = last.bin")
    close = close.withColumn("reached", F.col("last.before") + F.sum("size").over(within))
    taken = close.where(F.col("reached") - F.col("size") / 2 <= F.col("wanted")).groupBy("key").agg(F.max("rank").alias("cut"))
    floor = last.select("key", (F.col("last.bin") / BINS).alias("floor"))
    return cut_lineage(
        plan.join(floor, "key", "left").join(taken, "key", "left").select(
            "key", "source_size", "target", "copies", "chance", "mean_length", F.coalesce("cut", "floor", F.lit(0.0)).alias("cut")
        )
    )


def _sized(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id",
        "source",
        source_key(F.col("source")).alias("key"),
        word_count(F.col("text")).alias("size"),
        text_length(F.col("text")).alias("length"),
        random_number("doc_id", "text").alias("random"),
    )


def _rank() -> Column:
    return rank(F.col("random"), F.col("chance"), F.col("length") / F.col("mean_length"))


def _copies() -> Column:
    extra = (F.col("chance") > 0) & (_rank() <= F.col("cut"))
    return F.col("copies") + F.coalesce(extra, F.lit(False)).cast("int")


def mix_sources(documents: DataFrame, most: float = 3.0) -> DataFrame:
    """Documents repeated or left out so that each source comes near its word target; same columns."""
    plan = mixing_plan(cut_lineage(_sized(documents)), most)
    row = F.struct(*[documents[name] for name in documents.columns]).alias("mixed_row")
    keyed = documents.select(
        row,
        source_key(F.col("source")).alias("key"),
        random_number("doc_id", "text").alias("random"),
        text_length(F.col("text")).alias("length"),
    )
    counted = join_sources(keyed, plan).select("mixed_row", F.explode(F.array_repeat(F.lit(0), _copies())).alias("copy"))
    return counted.select("mixed_row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and word target, and the words the mix takes of it.

    Every document appears once per row. A null source is a source of its own, an empty or null text
    has size 0, and no document is taken more than three times.
    """
    sized = cut_lineage(_sized(read_table(spark, tables_dir, "documents")))
    joined = join_sources(sized, mixing_plan(sized))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))

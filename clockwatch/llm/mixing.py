"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in equal blocks of words.  Blocks go to sources by the
highest quotients of target and odd divisors, and a source's blocks go to its
shards (hash buckets of its documents) in the same way, so every shard knows
an integer quota.  Each shard then takes its quota from its documents in a
seeded order: whole documents, the last one cut, and from the start again
where the quota exceeds the shard.

Only built-in Spark functions are used.  The sizes of the documents are
checkpointed once, so texts are read once; no task sees more than one shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clockwatch.llm.texts import WORD_PATTERN
from clockwatch.session import checkpoint_dir

BLOCK_WORDS = 32
DOCUMENTS_PER_SHARD = 4096
MOST_SHARDS = 1024
BROADCAST_SOURCES = 100_000
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(
    sources: DataFrame, share: float = 1.5, most_repeats: float = 2.0, weights: tuple[float, ...] = WEIGHTS
) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order (null last) weigh ``weights``, repeating.  They
    split ``share`` times the total size by weight, but none gets more than
    ``most_repeats`` times its own size; what it can't take goes to the others.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.get(F.array(*map(F.lit, weights)), place)
    rows = sources.withColumn("_weight", weight).withColumn("_most", most_repeats * F.col("source_size"))
    # Sources fill up in the order of limit by weight; the level is what one unit
    # of weight gets once all earlier ones are full.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    left = share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    open_weight = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(left / open_weight <= F.col("_most") / F.col("_weight"), left / open_weight)
    return (
        rows.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_most", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most"))))
        .drop("_weight", "_most", "_level")
    )


def apportion(table: DataFrame, keys: list[str], weight: str, seats: str, out: str, within: list[str] | None = None) -> DataFrame:
    """Add ``out``: the Sainte-Laguë share of ``seats`` by ``weight``, within each group.

    ``seats`` is the same in all rows of a group.  Quotients are only compared
    near the proportional share: rounding moves the divisor by at most half a
    seat per row, which leaves about four candidate seats a row.
    """
    within = within or []
    group = Window.partitionBy(*within)
    part = F.coalesce(F.try_divide(F.col(weight), F.sum(weight).over(group)), F.lit(0.0))
    slack = F.count(F.lit(1)).over(group) / 2
    low = F.greatest(F.floor(part * (F.col(seats) - slack) - 0.5), F.lit(0))
    high = F.ceil(part * (F.col(seats) + slack) + 0.5)
    bounded = table.withColumn("_low", low).withColumn("_high", high).withColumn(
        "_open", F.col(seats) - F.sum("_low").over(group)
    )
    best = Window.partitionBy(*within).orderBy(F.col("_quotient").desc(), *keys, "_seat")
    taken = (
        bounded.select(*within, *keys, weight, "_open", F.explode(F.sequence(F.col("_low") + 1, F.col("_high"))).alias("_seat"))
        .withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") - 1))
        .withColumn("_taken", (F.row_number().over(best) <= F.col("_open")).cast("bigint"))
        .groupBy(*within, *keys)
        .agg(F.sum("_taken").alias("_taken"))
    )
    return (
        bounded.join(taken, [*within, *keys], "left")
        .withColumn(out, F.col("_low") + F.coalesce("_taken", F.lit(0)))
        .drop("_low", "_high", "_open", "_taken")
    )


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 42
) -> DataFrame:
    """Words to take from each document for a weighted mix of all sources.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (words wanted
    of its source), ``taken_first`` and ``taken_again`` (words from its start in
    the first and second pass) and ``taken``, their sum.  Documents without
    words take part with size 0.  Rows with equal ids are separate documents.
    An empty table gives no rows.  The result depends only on the rows and the
    seed.
    """
    checkpoint_dir(docs.sparkSession)
    # Equal ids get places of their own by size, so reruns agree.
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ).withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).checkpoint()

    sources = sizes.groupBy("key").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")
    )
    wanted = source_targets(sources).withColumn(
        "_blocks", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("bigint")
    )
    shards = F.least(F.lit(MOST_SHARDS), F.ceil(F.col("documents") / DOCUMENTS_PER_SHARD))
    quotas = (
        apportion(wanted, ["key"], "target", "_blocks", "source_blocks")
        .select("key", "source_size", "target", "source_blocks", shards.alias("shards"))
        .checkpoint()
    )
    place = F.xxhash64(F.lit(seed), "id")
    # A source may hold most documents, so rows are dealt by shard, not by source.
    sources = quotas.select("key", "shards")
    sources = F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources
    dealt = sizes.join(sources, "key").select(
        "id", "key", "size", place.alias("place"), F.pmod(place, F.col("shards")).alias("shard")
    ).repartition("key", "shard")
    by_shard = dealt.groupBy("key", "shard").agg(F.sum("size").alias("shard_size")).join(quotas, "key")
    by_shard = apportion(by_shard, ["shard"], "shard_size", "source_blocks", "blocks", within=["key"])
    shard = Window.partitionBy("key", "shard").orderBy("place", "id", "size")
    before = F.sum("size").over(shard.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    quota = F.col("blocks") * BLOCK_WORDS
    take = lambda most: F.greatest(F.lit(0), F.least(F.col("size"), most)).cast("bigint")
    return (
        dealt.withColumn("before", before)
        .join(by_shard.select("key", "shard", "shard_size", "source_size", "target", "blocks"), ["key", "shard"])
        .select(
            F.col("id").alias(id_col), "size", "source_size", "target",
            take(quota - F.col("before")).alias("taken_first"),
            take(quota - F.col("shard_size") - F.col("before")).alias("taken_again"),
        )
        .withColumn("taken", F.col("taken_first") + F.col("taken_again"))
    )


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 42
) -> DataFrame:
    """The mix itself: the rows of ``docs`` once for each pass that takes them.

    A document taken in part keeps its first words, with the white space before
    each.  Rows are told apart by id, source and text, so a null or shared id
    does no harm; rows equal in all three are taken alike.  Documents without
    words are not part of a mix.
    """
    # Rows travel as one column, so their names can't meet those used here.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, source_col, text_col).alias("id"))
    sized = rows.select("id", F.col("row")[text_col].alias("text"), F.col("row")[source_col].alias("source"))
    passes = mix(sized, "id", "text", "source", seed).groupBy("id").agg(
        F.max("size").alias("size"), F.array(F.max("taken_first"), F.max("taken_again")).alias("passes")
    )
    taken = rows.join(passes, "id").select("row", "size", F.explode("passes").alias("words")).where("words > 0")
    text = F.col("row")[text_col]
    words = F.regexp_extract_all(text, F.lit(f"[\\x20\\x09-\\x0D]*{WORD_PATTERN}"), F.lit(0))
    start = F.array_join(F.slice(words, F.lit(1), F.col("words").cast("int")), "")
    cut = F.when(F.col("words") < F.col("size"), start).otherwise(text)
    return taken.select(*[(cut if name == text_col else F.col("row")[name]).alias(name) for name in docs.columns])

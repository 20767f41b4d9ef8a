"""Mixing sources to target weights with equal-token blocks.

Sources get token targets by weight, blocks of equal size are apportioned by
highest quotients (Sainte-Lague), and each source's documents, laid out in a
seeded order, fill its blocks. A source is cut into shards of bounded size, so
one that holds a third of the corpus is many independent pieces of work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailyard.llm import corpus

# Divisors tried in one pass over the shards while searching the common one.
TRIED = 64


def document_sizes(docs: DataFrame, row: str | None = None) -> DataFrame:
    """doc_id, source and size, the number of words (0 for a missing text); also row, if ``docs`` has numbers.

    ``unnamed`` is the text's hash where there is no doc_id to order by.
    """
    return docs.select(
        "doc_id",
        F.when(F.col("doc_id").isNull(), F.xxhash64(corpus.whole_text())).alias("unnamed"),
        (F.col(row) if row else F.lit(None).cast("long")).alias("row"),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(corpus.whole_text(), F.lit(corpus.WORD)).cast("long").alias("size"),
    )


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, by code point with the missing one last, the weights in turn.

    The window sees one row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, place % len(weights)))


def fair_level(sources: DataFrame, budget: float, most: float) -> float:
    """Tokens per unit of weight when no source exceeds ``most`` times its size.

    Each pass fixes the sources that reach their limit and shares what is left
    among the others; the level only rises, so it ends when none is added.
    """
    level, full = 0.0, -1
    while True:
        limited = F.col("source_size") * most <= F.col("weight") * level
        row = sources.agg(
            F.count_if(limited).alias("full"),
            F.sum(F.when(limited, F.col("source_size") * most)).alias("fixed"),
            F.sum(F.when(~limited, F.col("weight"))).alias("free"),
        ).first()
        if row["full"] == full or not row["free"]:
            return level if row["free"] else math.inf
        full, level = row["full"], (budget - (row["fixed"] or 0.0)) / row["free"]


def block_quota(target: Column, divisor: float) -> Column:
    """Blocks won by a shard: its quotients target / (2k + 1) that reach divisor / 2."""
    return F.floor(target / F.lit(divisor) + 0.5)


def common_divisor(shards: DataFrame, blocks: int, block_words: int) -> float:
    """The divisor at which the highest quotients hand out ``blocks`` blocks.

    Taking the highest quotients is the same as rounding every target by one
    common divisor. Each pass tries many divisors in one aggregate over the
    shards and narrows the range between them. Shards that tie for the last
    block all get it.
    """
    low, high = block_words / 4.0, block_words * 4.0
    for _ in range(5):
        tried = [low + (high - low) * i / TRIED for i in range(TRIED + 1)]
        given = shards.agg(*[F.sum(block_quota(F.col("target"), d)).alias(f"d{i}") for i, d in enumerate(tried)]).first()
        enough = [i for i in range(TRIED + 1) if (given[i] or 0) >= blocks]
        last = enough[-1] if enough else 0
        low, high = tried[last], tried[min(last + 1, TRIED)]
    return low


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 8,
    shard_words: int = 100_000,
    seed: int = 17,
    row: str | None = None,
) -> DataFrame:
    """Decide how many words of each document a mix takes.

    Targets share ``share`` times all words by weight; a source stops at
    ``most`` times its size and the excess goes to the others. Returns one row
    per document: doc_id, size, source_size, target (of its source), taken
    (words taken, repeats counted, at most ``ceil(most)`` times the size).
    Documents without words, and every row of an empty corpus, take 0. A
    missing source is a source of its own. Equal seeds give equal mixes. With
    ``row``, a column of unique numbers, the result has it as row too.
    """
    sizes = corpus.stored(document_sizes(docs, row), "mixing")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    sources = corpus.stored(cycled_weights(totals, weights), "mixing")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least(F.col("source_size") * F.lit(float(most)), F.col("weight") * F.lit(fair_level(sources, budget, most)))
    # Written above, so Spark knows the size of the table of sources: it is
    # broadcast when small and otherwise joined with hot sources split.
    goals = sources.select(F.col("source").alias("of"), "source_size", "source_rows", target.alias("source_target"))
    placed = (
        sizes.join(goals, F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        # Texts without words are spread too.
        .withColumn("shards", F.ceil(F.greatest("source_size", "source_rows") / shard_words))
        .withColumn("order", F.xxhash64("doc_id", F.lit(seed), "unnamed"))
        .withColumn("shard", F.pmod(F.xxhash64("order"), F.col("shards")))
    )
    part = F.col("source_target") * F.col("shard_size") / F.greatest(F.col("source_size"), F.lit(1))
    shards = corpus.stored(
        placed.groupBy("source", "shard", "source_size", "source_target")
        .agg(F.sum("size").alias("shard_size"))
        .select(part.alias("target")),
        "mixing",
    )
    divisor = common_divisor(shards, round(budget / block_words), block_words)

    shard = Window.partitionBy("source", "shard")
    laid_out = placed.withColumn("shard_size", F.sum("size").over(shard)).withColumn(
        "begin", F.sum("size").over(shard.orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1))
    )
    held = F.ceil(F.col("shard_size") / block_words)
    return (
        laid_out.withColumn("held", F.greatest(held, F.lit(1)))
        .withColumn("quota", F.least(block_quota(part, divisor), F.col("held") * math.ceil(most)))
        .withColumn("rounds", F.floor(F.col("quota") / F.col("held")))
        .withColumn("reach", (F.col("quota") % F.col("held")) * block_words - F.coalesce("begin", F.lit(0)))
        .select(
            *(["row"] if row else []),
            "doc_id",
            "size",
            "source_size",
            F.col("source_target").alias("target"),
            (F.col("size") * F.col("rounds") + F.greatest(F.lit(0), F.least("size", "reach"))).cast("long").alias("taken"),
        )
    )


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    Texts stay whole, and one taken more than once gives several rows. The
    last block of a shard mostly ends inside a document; that one is taken if
    the block reaches its middle. Documents that the mix doesn't take are left out.
    """
    rows = corpus.numbered(docs, "mixing")
    taken = mix_documents(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), row="row", **options)
    copies = taken.where("2 * taken >= size and size > 0").select("row", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    return rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def run_source_mixing(spark: SparkSession, base_dir: str) -> DataFrame:
    return mix_documents(corpus.read_documents(spark, base_dir))

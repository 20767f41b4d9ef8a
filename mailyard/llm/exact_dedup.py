"""Exact duplicate removal by content-defined chunk recipes.

Every text is cut where its own content says so, and each chunk is named by a
64-bit key whose SHA-256 digests are compared before the name is trusted. A
document is then the ordered list of its chunk names (its recipe), and two
documents are equal when their recipes are. Texts are read once and never
shuffled: only keys and digests move, about one per kilobyte of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailyard.llm import corpus

# A chunk ends after this context, about once in a thousand characters of prose.
BOUNDARY = r"[aeiou]\s[dgk]\S[nrst]"


def chunk_pattern(min_chars: int = 256, max_chars: int = 8192) -> str:
    """Pattern whose successive matches are the chunks of a text.

    A chunk ends at the first boundary (or the end of the text) after
    ``min_chars`` characters; text without one is cut every ``max_chars``.
    """
    return rf"(?s).{{{min_chars},{max_chars}}}?(?:(?<={BOUNDARY})|\z)|.{{1,{max_chars}}}"


def chunk_digests(docs: DataFrame, min_chars: int = 256, max_chars: int = 8192) -> DataFrame:
    """One row per document: row, doc_id, text_sha256 and the (key, digest) list of its chunks."""
    text = docs.select("doc_id", corpus.lower_ascii(corpus.whole_text()).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(chunk_pattern(min_chars, max_chars)), F.lit(0))
    return text.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(
            chunks, lambda c: F.struct(F.xxhash64(c).alias("key"), F.unhex(F.sha2(c, 256)).alias("digest"))
        ).alias("chunks"),
    )


def recipes(digests: DataFrame) -> DataFrame:
    """Replace each chunk by its verified identifier: (row, recipe).

    Chunks that share a key but not a digest are different and are numbered
    apart, so equal identifiers always mean equal chunks.
    """
    uses = digests.select("row", F.posexplode("chunks").alias("place", "chunk")).select(
        "row", "place", "chunk.key", "chunk.digest"
    )
    # Joining on key and digest while the window is dealt by key alone makes
    # both sides exchange anew, so a chunk that is very common can be split.
    named = (
        uses.groupBy("key", "digest")
        .agg(F.count("*").alias("uses"))
        .withColumn("ordinal", F.row_number().over(Window.partitionBy("key").orderBy("digest")))
        .drop("uses")
    )
    return (
        uses.join(named, ["key", "digest"])
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "key", "ordinal"))).alias("parts"))
        .select("row", F.transform("parts", lambda p: F.struct(p["key"], p["ordinal"])).alias("recipe"))
    )


def group_copies(docs: DataFrame, min_chars: int = 256, max_chars: int = 8192) -> DataFrame:
    """Find documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of its
    group), group_size, kept and text_sha256 (of the lower-cased text). A
    missing text is an empty one, and all empty texts are one group. Of rows
    that repeat a doc_id and text, one is kept; a missing doc_id sorts lowest.
    Other columns are ignored; an empty table gives an empty result.
    """
    digests = corpus.stored(chunk_digests(docs, min_chars, max_chars), "exact_dedup")
    listed = corpus.stored(
        digests.select("row", "doc_id", "text_sha256", F.size("chunks").alias("n_chunks"))
        .join(recipes(digests), "row", "left")
        .withColumn("recipe", F.coalesce("recipe", F.array().cast("array<struct<key:bigint,ordinal:int>>"))),
        "exact_dedup",
    )
    groups = listed.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"),
        F.count("*").alias("group_size"),
        F.first("n_chunks").alias("n_chunks"),
    )
    # As above: the second join column lets a huge group of copies be split.
    return listed.join(groups, ["recipe", "n_chunks"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, one with the largest doc_id."""
    rows = corpus.numbered(docs, "exact_dedup")
    grouped = group_copies(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text"))
    return corpus.without_rows(rows, grouped.where(~F.col("kept")).select("doc_id.row"))


def run_exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return group_copies(corpus.read_documents(spark, base_dir))

"""Near-duplicate removal by SimHash with pigeonring filtering.

A fingerprint has 64 bits, cut into a ring of ``max_bits + 1`` segments. If two
fingerprints differ in at most ``max_bits`` bits, then from some segment on
every chain of neighbouring segments stays within its proportional share of
the differences. The first segment of that chain must be equal and the second
differ in at most one bit, so half of the second is equal too: these shared
bits are the join key (32 of 64 for two differing bits). Pairs that meet are
tested for the whole chain before their distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import corpus
from mailyard.llm.components import connected_components

BITS, SEED = 64, 42
# Shingles hashed at a time, so a very long text needs little memory.
STEP = 1 << 16
# Keys shared by more fingerprints than this are resolved without pairs.
MOST_SHARING = 50


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII blanks split
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), STEP):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + STEP], ends[at : at + STEP])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (signed) of every whole text; a missing text is empty."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.select("doc_id", simhash(corpus.whole_text()).alias("fingerprint"))


def segment_masks(max_bits: int) -> list[int]:
    """Masks of the ring's segments, as even as can be."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def shared_keys(max_bits: int) -> list[tuple[int, int]]:
    """(first segment of the chain, bits that must be equal) of every join key."""
    segments, keys = segment_masks(max_bits), []
    for i, first in enumerate(segments):
        second = segments[(i + 1) % len(segments)]
        places = [b for b in range(BITS) if second >> b & 1]
        low = sum(1 << b for b in places[: len(places) // 2])
        keys += [(i, first | low), (i, first | (second ^ low))]
    return keys


def chain_holds(differing: Column, start: Column, max_bits: int) -> Column:
    """Whether all chains from segment ``start`` on stay within their share of ``max_bits``."""
    segments, holds = segment_masks(max_bits), F.lit(False)
    for i in range(len(segments)):
        mask, within = 0, F.lit(True)
        for length in range(1, len(segments) + 1):
            mask |= segments[(i + length - 1) % len(segments)]
            budget = length * max_bits // len(segments)
            within = within & (F.bit_count(differing.bitwiseAND(F.lit(signed(mask)))) <= budget)
        holds = holds | ((start == i) & within)
    return holds


def near_pairs(codes: DataFrame, max_bits: int) -> DataFrame:
    """Edges (high, low) that link all distinct fingerprints within ``max_bits``.

    Where many fingerprints share a key, pairs would grow with the square of
    their number. Those fingerprints are grouped instead by every value one
    bit away: two that differ in one or two bits meet at such a value, where
    at most 65 can, and each is linked to the least one there.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keys = F.array(
        *[
            F.struct(F.lit(n).alias("key_no"), F.lit(start).alias("start"), F.col("code").bitwiseAND(F.lit(signed(mask))).alias("key"))
            for n, (start, mask) in enumerate(shared_keys(max_bits))
        ]
    )
    keyed = codes.select("code", F.explode(keys).alias("k")).select("code", "k.*")
    crowded = corpus.stored(keyed.groupBy("key_no", "key").count().where(F.col("count") > MOST_SHARING).drop("count"), "simhash")
    sparse = keyed.join(crowded, ["key_no", "key"], "left_anti")
    differing = F.col("high").bitwiseXOR(F.col("low"))
    pairs = (
        sparse.withColumnRenamed("code", "high")
        .join(sparse.select("key_no", "key", F.col("code").alias("low")), ["key_no", "key"])
        .where("high > low")
        .where(chain_holds(differing, F.col("start"), max_bits))
        .where(F.bit_count(differing) <= max_bits)
        .select("high", "low")
    )
    dense = keyed.join(crowded, ["key_no", "key"], "left_semi").select("code").distinct()
    if max_bits == 1:
        around = F.array(*[F.col("code").bitwiseAND(F.lit(signed(((1 << BITS) - 1) ^ (1 << b)))) for b in range(BITS)])
        # Equal without bit b: a pair that differs there only.
        points = dense.select("code", F.posexplode(around).alias("bit", "point"))
    else:
        around = F.array(F.col("code"), *[F.col("code").bitwiseXOR(F.lit(signed(1 << b))) for b in range(BITS)])
        points = dense.select("code", F.lit(0).alias("bit"), F.explode(around).alias("point"))
    met = points.groupBy("bit", "point").agg(F.min("code").alias("low"), F.collect_list("code").alias("codes"))
    links = met.where(F.size("codes") > 1).select(F.explode("codes").alias("high"), "low").where("high > low")
    return pairs.union(links)


def group_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: doc_id, fingerprint (signed 64-bit number)
    and component_id (the smallest doc_id that can be reached, itself
    included). Texts without words have fingerprint 0 and are linked like
    others. A missing doc_id is ignored in component_id unless its group has
    no other. Other columns are ignored.
    """
    coded = corpus.stored(fingerprints(docs, shingle_words), "simhash")
    codes = corpus.stored(coded.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_doc")), "simhash")
    roots = connected_components(near_pairs(codes.select("code"), max_bits))
    rooted = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    least = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    # Written, so that a fingerprint shared by very many documents can be split in the join.
    labels = corpus.stored(rooted.join(least, "root").select(F.col("code").alias("fingerprint"), "component_id"), "simhash")
    return coded.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group, one with the smallest doc_id; a missing one sorts last."""
    rows = corpus.numbered(docs, "simhash")
    name = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    grouped = group_near_copies(rows.select(name.alias("doc_id"), "doc.text"), shingle_words, max_bits)
    return corpus.without_rows(rows, grouped.where(F.col("doc_id.row") != F.col("component_id.row")).select("doc_id.row"))


def run_simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    grouped = group_near_copies(corpus.read_documents(spark, base_dir))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

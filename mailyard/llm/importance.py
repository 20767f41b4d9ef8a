"""Quality selection by importance resampling.

Two generative models count hashed words and word pairs, one in good texts and
one in the whole corpus. The log of their ratio is a document's importance
weight; adding Gumbel noise and taking the largest sums draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import corpus

FEATURES = 10_000
# Limits tried in one pass while looking for the last document taken.
TRIED = 64


def hashed_ngrams(text: str) -> np.ndarray:
    """Feature numbers of all words and pairs of neighbouring words, A-Z in lower case."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return (np.concatenate([hashes, pairs]) % np.uint64(FEATURES)).astype(np.int64)


def ngram_models(docs: DataFrame, good: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of every feature in good texts and in all texts.

    ``good`` holds a bounded number of ids, so it is broadcast; only sums per
    feature reach the driver.
    """
    texts = docs.select("doc_id", corpus.whole_text().alias("text")).join(F.broadcast(good.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"].notna()):
                found = np.bincount(hashed_ngrams(text), minlength=FEATURES)
                sums[1] += found
                if good:
                    sums[0] += found
        yield pd.DataFrame({"feature": np.arange(FEATURES), "good": sums[0], "every": sums[1]})

    rows = texts.select("text", "good").mapInPandas(count, "feature int, good long, every long").groupBy("feature").agg(F.sum("good"), F.sum("every"))
    counts = np.ones((2, FEATURES))
    for feature, good_count, every in rows.collect():
        counts[:, feature] += good_count, every
    logs = np.log(counts / counts.sum(1, keepdims=True))
    return logs[0], logs[1]


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value: each pass counts the rows above many limits at once."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while k > 0 and low is not None and low < high:
        limits = np.linspace(low, high, TRIED + 1)
        above = rows.agg(*[F.count_if(F.col(column) >= float(x)).alias(f"n{i}") for i, x in enumerate(limits)]).first()
        last = max((i for i, n in enumerate(above) if n >= k), default=0)
        if above[last] == k or last == TRIED or (float(limits[last]), float(limits[last + 1])) == (low, high):
            return float(limits[last])
        low, high = float(limits[last]), float(limits[last + 1])
    return low if k > 0 and low is not None else float("inf")


def resample(docs: DataFrame, good: DataFrame, share: float, most_rows: int = 20_000, seed: int = 11) -> DataFrame:
    """Draw ``share`` of the documents towards the distribution of the ``good`` ones.

    Learns from up to ``most_rows`` ids of ``good``, taken by hash, and from
    the whole corpus. Returns one row per document: doc_id, log_weight,
    gumbel_key and selected. Missing and empty texts weigh 1 (log 0). Rows
    with equal keys at the limit are all taken. Other columns are ignored.
    """
    chosen = corpus.sampled(good.where("doc_id is not null").select("doc_id").distinct(), most_rows)
    wanted, every = ngram_models(docs, chosen)
    ratio = wanted - every

    @F.pandas_udf("double")
    def log_weight(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([float(ratio[hashed_ngrams(t)].sum()) for t in batch], dtype="float64")

    # Evenly spread in (0, 1), from the id alone, so reruns agree.
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = docs.select("doc_id", log_weight(corpus.whole_text()).alias("log_weight"))
    keyed = corpus.stored(weighed.withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(even))), "importance")
    limit = kth_largest(keyed, "gumbel_key", round(share * keyed.count()))
    return keyed.withColumn("selected", F.col("gumbel_key") >= limit)


def run_importance_resampling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw as large a share of the corpus as is good among the labelled rows."""
    labels = corpus.read_labels(spark, base_dir).where("quality is not null")
    share = labels.agg(F.avg("quality")).first()[0]
    return resample(corpus.read_documents(spark, base_dir), labels.where("quality = 1"), 1.0 if share is None else float(share))

"""Quality rules: a decision list learnt from labelled text statistics.

Rules are conjunctions of thresholds on a document's statistics. Sequential
covering grows one rule at a time towards the low-quality documents that no
earlier rule covers, prunes it on rows it hasn't seen, and keeps it only if it
is right there nearly always. The list becomes one ordered Spark conditional.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import corpus

BLANKS, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclaims", "n_lines", "n_distinct"]


def repeated_words(numbers: np.ndarray, size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur at least twice, the first included.

    Windows are named by joining names of shorter ones, so equal names mean equal words.
    """
    if len(numbers) <= size:
        return 0
    names, length = numbers, 1
    while length < size:
        step = min(length, size - length)
        joined = names[: len(names) - step] * (len(numbers) + 1) + names[step:]
        names = np.unique(joined, return_inverse=True)[1]
        length += step
    again = np.flatnonzero(np.bincount(names)[names] > 1)
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in COUNTS, over the whole text."""
    octets = text.encode("utf-8", "surrogatepass")
    words = octets.split()
    numbers: dict[bytes, int] = {}
    order = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    codes = np.frombuffer(octets, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(order),
        int(((codes >= 65) & (codes <= 90)).sum()),
        text.count("!"),
        len(lines),
        len(numbers),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of every whole text; all 0 for a missing one."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([text_counts(t) for t in batch], columns=COUNTS, dtype="int64")

    return docs.select("doc_id", count(corpus.whole_text()).alias("counts")).select("doc_id", "counts.*")


def measures() -> dict[str, Column]:
    """What rules may test: statistics that don't grow with the text, and its length."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / lines,
        "repeated_words": F.col("n_repeat_words") / words,
        "capitals_per_word": F.col("n_capitals") / words,
        "exclaims_per_word": F.col("n_exclaims") / words,
        "distinct_words": F.col("n_distinct") / words,
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.measure].to_numpy()
        return values >= self.threshold if self.above else values < self.threshold

    def column(self, given: dict[str, Column]) -> Column:
        value = given[self.measure]
        return value >= self.threshold if self.above else value < self.threshold


def covered(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *[c.covers(rows) for c in rule]])


def grow_rule(rows: pd.DataFrame, names: list[str], most_conditions: int = 4) -> list[Condition]:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    while len(rule) < most_conditions:
        bad = rows["bad"].to_numpy()
        if not bad.any() or bad.all():
            break
        best, gain = None, 1e-9
        before = np.log2(bad.mean())
        for name in names:
            for threshold in np.unique(np.quantile(rows.loc[bad, name], np.linspace(0, 1, 33))):
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    within = condition.covers(rows)
                    hits = (bad & within).sum()
                    if hits and hits * (np.log2(hits / within.sum()) - before) > gain:
                        best, gain = condition, hits * (np.log2(hits / within.sum()) - before)
        if best is None:
            break
        rule.append(best)
        rows = rows[best.covers(rows)]
    return rule


def precision(rule: list[Condition], rows: pd.DataFrame) -> float:
    within = covered(rule, rows)
    return (rows["bad"].to_numpy()[within].sum()) / (within.sum() + 1)


def learn_rules(rows: pd.DataFrame, names: list[str], least_right: float = 0.95, seed: int = 3) -> list[list[Condition]]:
    """Sequential covering over labelled rows (measures and ``bad``): rules that each reject a document."""
    draw, rules = np.random.default_rng(seed), []
    while rows["bad"].any():
        growing = draw.random(len(rows)) < 2 / 3
        grown, unseen = rows[growing], rows[~growing]
        rule = grow_rule(grown, names)
        while len(rule) > 1 and precision(rule[:-1], unseen) >= precision(rule, unseen):
            rule = rule[:-1]
        within = covered(rule, unseen)
        if not rule or not within.any() or unseen["bad"].to_numpy()[within].mean() < least_right:
            break
        rules.append(rule)
        rows = rows[~covered(rule, rows)]
    return rules


def rejected(rules: list[list[Condition]]) -> Column:
    """The decision list as one ordered conditional: true at the first rule that holds."""
    given, verdict = measures(), F.lit(False)
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(given)
        verdict = F.when(holds, True).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, labelled: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Statistics of every document, whether fixed limits reject it, and whether it is kept.

    ``labelled`` has doc_id and label (1 good, 0 bad); rules are learnt from up
    to ``most_rows`` of its rows, taken by hash. Fixed limits reject texts
    under 10 words or with over 20 % repeated words. Without bad examples only
    these apply. Missing and empty texts have 0 words; other columns are ignored.
    """
    counted = corpus.stored(text_statistics(docs), "quality_rules")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    known = labelled.where(F.col("label").isin(0, 1)).select("doc_id", (F.col("label") == 0).alias("bad"))
    sample = corpus.sampled(known.join(counted.where(~failed), "doc_id"), most_rows)
    rows = sample.select("bad", *[column.alias(name) for name, column in measures().items()]).toPandas()
    rules = learn_rules(rows.astype({"bad": bool}), list(measures()))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~rejected(rules))


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = corpus.read_labels(spark, base_dir).select("doc_id", F.col("quality").alias("label"))
    judged = judge_quality(corpus.read_documents(spark, base_dir), labelled)
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept")

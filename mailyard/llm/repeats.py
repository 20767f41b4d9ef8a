"""Removal of passages that repeat, by a depth-limited radix sort of suffixes.

Suffixes are told apart by their first ``threshold`` bytes only (their window),
one digit at a time, and leave the sort as soon as they are alone. The most
significant digit is the gram of the window with the least hash: equal windows
have it at the same place, and neighbouring windows mostly share it, so a run
of suffixes takes part as one row. Runs that agree in that digit are equal as a
whole, or are cut into shorter runs, whose digit is all that their windows have
in common, and at last into single windows. Groups that are still together at
the end are exactly the repeated windows. About one row for 70 bytes moves, not
the text.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from mailyard.llm import corpus

# Windows looked at together, so a very long text needs little memory.
BLOCK = 1 << 19
# Windows in a row when runs are cut, and the last pass, which tells single windows apart.
WIDTHS = (8, 1)
RUN = "doc_id string, digest long, first int, windows int, gram int, settled boolean, digit long, whole long"
RUN_SCHEMA = pa.schema(
    [("doc_id", pa.string()), ("digest", pa.int64()), ("first", pa.int32()), ("windows", pa.int32()), ("gram", pa.int32())]
    + [("settled", pa.bool_()), ("digit", pa.int64()), ("whole", pa.int64())]
)
RESULT = "doc_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def gram_size(threshold: int) -> int:
    """Bytes of the first digit: a power of two, a third of the window or a little less."""
    return 1 << max(0, (threshold // 3).bit_length() - 1)


def gram_ranks(text: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit hash of the ``size`` bytes from each place on, built by doubling."""
    ranks, step = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while step < size:
        ranks = ranks[:-step] * np.uint64(0xD6E8FEB86659FD93) + ranks[step:]
        ranks ^= ranks >> np.uint64(32)
        step *= 2
    return ranks * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)


def least_places(ranks: np.ndarray, span: int) -> np.ndarray:
    """The place of the least of each ``span`` neighbouring ranks, the first among equals."""
    least, width = ranks << np.uint64(32) | np.arange(len(ranks), dtype=np.uint64), 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def window_runs(text: bytes, threshold: int) -> Iterator[tuple[int, int, int]]:
    """(first window, number of windows, place of the gram) of neighbours that share their gram."""
    size = gram_size(threshold)
    for at in range(0, len(text) - threshold + 1, BLOCK):
        part = np.frombuffer(text[at : at + BLOCK + threshold - 1], np.uint8)
        places = least_places(gram_ranks(part, size), threshold - size + 1)
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        counts = np.diff(starts, append=len(places))
        yield from zip((starts + at).tolist(), counts.tolist(), (places[starts] + at).tolist())


def hashed(text: bytes) -> int:
    """A signed 64-bit hash."""
    return xxh3_64_intdigest(text) - (1 << 63)


def cut_run(first: int, windows: int, gram: int, width: int) -> Iterator[tuple[int, int, int]]:
    """The run in stretches of ``width`` windows, counted from its gram: (first, windows, last window of the grid cell).

    Equal windows of two runs so fall into equal cells, wherever the runs begin.
    """
    at = first
    while at < first + windows:
        last = gram - (gram - at) // width * width
        count = min(last + 1, first + windows) - at
        yield at, count, last
        at += count


def columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """The batch's rows, with the text as bytes."""
    return zip(*[(c.cast(pa.binary()) if n == "text" else c).to_pylist() for n in names for c in [batch.column(n)]])


def arrow_rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    values = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)


def in_slices(rows: Iterator[tuple], schema: pa.Schema, size: int = 100_000) -> Iterator[pa.RecordBatch]:
    while held := list(itertools.islice(rows, size)):
        yield arrow_rows(held, schema)


def find_runs(texts: DataFrame, threshold: int) -> DataFrame:
    """Every run of windows with its digit (the gram) and the hash of its whole text."""
    size = gram_size(threshold)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (doc_id, digest, first, count, gram, False, hashed(text[gram : gram + size]), hashed(text[first : first + count - 1 + threshold]))
                for doc_id, digest, text in columns(batch, "doc_id", "digest", "text")
                for first, count, gram in window_runs(text, threshold)
            )
            yield from in_slices(rows, RUN_SCHEMA)

    return texts.mapInArrow(runs, RUN)


def cut_runs(texts: DataFrame, runs: DataFrame, threshold: int, width: int) -> DataFrame:
    """The runs cut into stretches of ``width`` windows; a stretch's digit is the text that all windows of its cell share."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (doc_id, digest, at, count, r["gram"], r["settled"], hashed(text[last : last - width + 1 + threshold]), hashed(text[at : at + count - 1 + threshold]))
                for doc_id, digest, text, runs in columns(batch, "doc_id", "digest", "text", "runs")
                for r in runs
                for at, count, last in cut_run(r["first"], r["windows"], r["gram"], width)
            )
            yield from in_slices(rows, RUN_SCHEMA)

    by_text = runs.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("first", "windows", "gram", "settled")).alias("runs"))
    # Written, so that Spark knows its size: while it is small, the texts stay where they are.
    by_text = corpus.stored(by_text, "repeats")
    return texts.join(by_text, same_text(texts, by_text)).select(texts["doc_id"], texts["digest"], "text", "runs").mapInArrow(stretches, RUN)


def same_text(left: DataFrame, right: DataFrame) -> Column:
    return (left["digest"] == right["digest"]) & left["doc_id"].eqNullSafe(right["doc_id"])


def sort_pass(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group runs by digit; return those that repeat as a whole, and those to be cut further.

    Of equal runs only one goes on, marked as settled: it is there for others
    that may share some of its windows.
    """
    runs = corpus.stored(runs, "repeats")
    shared = corpus.stored(runs.groupBy("digit").count().where("count > 1").select("digit"), "repeats")
    runs = corpus.stored(runs.join(shared, "digit"), "repeats")
    one = F.min(F.struct("doc_id", "digest", "first", "windows", "gram", "settled")).alias("one")
    texts = corpus.stored(runs.groupBy("digit", "whole").agg(F.count("*").alias("copies"), one), "repeats")
    repeated = runs.where("not settled").join(texts.where("copies > 1").select("digit", "whole"), ["digit", "whole"])
    mixed = corpus.stored(texts.groupBy("digit").count().where("count > 1").select("digit"), "repeats")
    further = texts.join(mixed, "digit").select("one.*", "copies").withColumn("settled", F.expr("settled or copies > 1"))
    return repeated.select("doc_id", "digest", "first", "windows"), further.drop("copies")


def repeated_windows(texts: DataFrame, threshold: int) -> DataFrame:
    """Per text with repeats: doc_id, digest and its repeated windows as (first, stop) stretches."""
    repeated, further = sort_pass(find_runs(texts, threshold))
    for width in WIDTHS:
        if width < threshold:
            more, further = sort_pass(cut_runs(texts, further, threshold, width))
            repeated = repeated.union(more)
    # Join stretches that touch, so that what goes back to the texts stays small.
    in_text = Window.partitionBy("doc_id", "digest").orderBy("first")
    stop = F.col("first") + F.col("windows")
    touching = repeated.distinct().withColumn("stop", stop).withColumn("new", F.col("first") > F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1)))
    numbered = touching.withColumn("part", F.sum(F.coalesce("new", F.lit(True)).cast("int")).over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("doc_id", "digest", "part").agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
    return corpus.stored(joined.groupBy("doc_id", "digest").agg(F.collect_list(F.struct("first", "stop")).alias("stretches")), "repeats")


def without_stretches(text: bytes, stretches: list[dict] | None, threshold: int) -> tuple[bytes, int]:
    """The text without all bytes that the given windows cover, and the number of gaps."""
    spans = []
    for start, stop in sorted((s["first"], s["stop"] - 1 + threshold) for s in stretches or []):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    edges = [0, *(e for span in spans for e in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), len(spans)


def remove_repeats(docs: DataFrame, threshold: int = 200, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a ``threshold``-byte string that also starts elsewhere.

    Texts are UTF-8 bytes; strings never cross texts, may overlap, and are
    judged on the input. Returns one row per input row: doc_id, n_bytes,
    n_removed, n_spans (removed stretches) and kept_sha256 (of the bytes that
    stay), and with ``with_text`` those bytes as ``kept``, which may cut a
    character. A missing text is empty; repeated rows are copies of each
    other, so long ones lose everything. Other columns are ignored.
    """
    text = corpus.whole_text()
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    repeated = repeated_windows(texts, threshold)
    fields = [("doc_id", pa.string()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
    schema = pa.schema(fields + [("kept", pa.binary())] * with_text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, whole, stretches in columns(batch, "doc_id", "text", "stretches"):
                kept, gaps = without_stretches(whole, stretches, threshold)
                rows.append((doc_id, len(whole), len(whole) - len(kept), gaps, hashlib.sha256(kept).hexdigest(), *[kept] * with_text))
            yield arrow_rows(rows, schema)

    found = texts.join(repeated, same_text(texts, repeated), "left").select(texts["doc_id"], "text", "stretches")
    found = found.mapInArrow(cut, RESULT + ", kept binary" * with_text)
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def run_repeat_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_repeats(corpus.read_documents(spark, base_dir))

"""Phrases whose words stand together more often than they would by chance.

Two passes find and count them. In the first, every chunk of text counts its
phrases by hash, in hash partitions. The counts of a partition are merged into
one Misra-Gries summary, whose capacity exceeds the partition's mass divided by
the least count wanted, so no frequent phrase can be lost from it. Each chunk
gets back one bit for each of its phrases, which tells whether it survived, and
the second pass counts just those, word by word and exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from mailyard.llm import corpus
from mailyard.llm.chunks import distinct, packed, text_chunks, unpacked

# Bytes of text whose phrases one summary holds.
PARTITION_TEXT = 32 << 20
# Bytes of text whose phrases are counted together before they meet others.
CHUNK_TEXT = 6 << 20
# Places in a summary for each one needed; with more, fewer rare phrases survive beside the frequent ones.
ROOM = 8
# What each byte is: part of a word, a gap between words, or an end that no phrase crosses.
WORD, GAP, END = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[*b" \t"]], KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = GAP, END
CHUNK = "lang string, n long, words binary, tokens binary"
CHUNK_SCHEMA = pa.schema([("lang", pa.string()), ("n", pa.int64()), ("words", pa.binary()), ("tokens", pa.binary())])


def split_text(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words, each word occurrence by its number, and the piece it is in."""
    data = np.frombuffer(b"\n".join(texts.cast(pa.binary()).to_pylist()).lower(), np.uint8)
    kinds = KINDS[data]
    in_word = np.concatenate(([False], kinds == WORD, [False]))
    starts, stops = np.flatnonzero(in_word[1:] & ~in_word[:-1]), np.flatnonzero(~in_word[1:] & in_word[:-1])
    offsets = np.concatenate(([0], np.cumsum(stops - starts))).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word[1:-1]])])
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), np.cumsum(kinds == END)[starts] if len(starts) else starts


def phrase_keys(lang: str, words: pa.Array, tokens: np.ndarray, pieces: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, ... words: where they start, and a 64-bit hash of each."""
    factor, seed = np.uint64(0x9E3779B97F4A7C15), xxh3_64_intdigest(lang.encode()) & 0xFFFFFFFF
    hashes = np.array([xxh3_64_intdigest(w, seed) for w in words.cast(pa.binary()).to_pylist()], np.uint64)[tokens]
    keys = hashes
    for size in range(1, longest + 1):
        if size > 1:
            keys = (keys[: len(hashes) - size + 1] ^ keys[: len(hashes) - size + 1] >> np.uint64(32)) * factor + hashes[size - 1 :]
        whole = np.flatnonzero(pieces[: len(keys)] == pieces[size - 1 :])
        mixed = (keys[whole] ^ keys[whole] >> np.uint64(29)) * factor
        yield whole, mixed ^ mixed >> np.uint64(32)


def places(keys: np.ndarray, parts: int) -> np.ndarray:
    """Partition and 32-bit key in one number. Phrases that share it are told apart in the second pass."""
    return ((keys >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def in_planes(numbers: np.ndarray) -> np.ndarray:
    """The numbers' first bytes, then their second ones and so on: upper bytes are mostly alike, so this packs better."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.ravel().view("<u4")


def from_planes(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype("<u4").view(np.uint8).reshape(4, -1).T.ravel().view("<u4").astype(np.int64)


def as_lines(texts: pa.Array, bounds: list[int]) -> list[bytes]:
    """The texts between each two bounds as compressed lines."""
    lines = pc.binary_join_element_wise(texts.cast(pa.large_string()), *pa.array(["", "\n"], pa.large_string()))
    ends = np.frombuffer(lines.buffers()[1], np.int64)[bounds].tolist()
    return [zstandard.compress(lines.buffers()[2][a:b], 1) for a, b in zip(ends, ends[1:])]


def from_lines(*packs: bytes) -> pa.Array:
    data = np.frombuffer(b"".join(map(zstandard.decompress, packs)), np.uint8)
    ends = np.flatnonzero(data == ord("\n"))
    offsets = np.concatenate(([0], ends - np.arange(len(ends))))
    return pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data[data != ord("\n")])])


def unpacked_planes(data: bytes) -> list[np.ndarray]:
    return [from_planes(numbers) for numbers in unpacked(data)]


def part_bounds(numbers: np.ndarray) -> tuple[list[int], list[int]]:
    """The partitions of ordered places, and where each begins and the last ends."""
    parts, starts = np.unique(numbers >> 32, return_index=True)
    return parts.tolist(), [*starts.tolist(), len(numbers)]


def split_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of one language each: their different words, and their text as numbers of words and pieces."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches, CHUNK_TEXT):
            for lang in part.column("lang").unique().to_pylist():
                words, tokens, pieces = split_text(part.filter(pc.equal(part.column("lang"), lang)).column("text"))
                if len(tokens):
                    row = {"lang": lang, "n": len(tokens), "words": as_lines(words, [0, len(words)])[0], "tokens": packed(in_planes(tokens), in_planes(np.diff(pieces, prepend=0)))}
                    yield pa.RecordBatch.from_pylist([row], schema=CHUNK_SCHEMA)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), corpus.whole_text().alias("text"))
    return texts.mapInArrow(split, CHUNK)


def chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Array, np.ndarray, np.ndarray]]:
    """Each chunk's row, its different words, and the word and piece of each word occurrence."""
    for row in (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
        tokens, pieces = unpacked_planes(row["tokens"])
        yield row, from_lines(row["words"]), tokens, np.cumsum(pieces)


def phrase_counts(chunks: DataFrame, longest: int, parts: int) -> DataFrame:
    """Each chunk's phrases counted by hash, one packed row for each partition."""
    schema = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("keys", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, *text in chunk_rows(batches):
            numbers = np.sort(np.concatenate([places(keys, parts) for _, keys in phrase_keys(row["lang"], *text, longest)]))
            starts = np.flatnonzero(np.diff(numbers, prepend=-1))
            numbers, counts = numbers[starts], np.diff(starts, append=len(numbers))
            held, bounds = part_bounds(numbers)
            # Differences of ordered keys have fewer digits and so pack better.
            keys = [packed(in_planes(np.diff(numbers[a:b] & 0xFFFFFFFF, prepend=0)), in_planes(counts[a:b])) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array([row["chunk"]] * len(held), pa.int64()), pa.array(held, pa.int32()), pa.array(keys, pa.binary())], schema=schema)

    return chunks.select("chunk", "lang", "words", "tokens").mapInArrow(count, "chunk long, part int, keys binary")


class Summary:
    """A Misra-Gries summary: no key that makes up more than 1 / capacity of the mass is ever lost."""

    def __init__(self, capacity: int):
        self.capacity, self.taken = capacity, 0
        self.keys, self.counts, self.waiting = np.zeros(0, np.uint32), np.zeros(0, np.uint32), []

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add another summary's counts; they are worked in once they are as many as fit."""
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.work_in()

    def work_in(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip((self.keys, self.counts), *self.waiting))
        order = np.argsort(keys, kind="stable")
        keys, counts, self.waiting = keys[order], counts[order], []
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        self.keys, self.counts = keys[starts], np.add.reduceat(counts, starts, dtype=np.int64) if len(starts) else counts
        if len(self.keys) > self.capacity:
            # Take the largest count that doesn't fit from all, which frees enough places.
            least = np.partition(self.counts, len(self.counts) - self.capacity - 1)[len(self.counts) - self.capacity - 1]
            self.taken += int(least)
            self.keys, self.counts = self.keys[self.counts > least], self.counts[self.counts > least] - least

    def frequent(self, least: int) -> np.ndarray:
        """All keys that may have been there ``least`` times."""
        self.work_in()
        return self.keys[self.counts + self.taken >= least]


def surviving_keys(counts: DataFrame, least: int) -> DataFrame:
    """Per chunk and partition, a bit for each of its keys in order: whether it may be frequent in the corpus."""
    schema = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("alive", pa.binary())])

    def survive(rows: pa.Table) -> pa.Table:
        held = [[numbers.astype(np.uint32) for numbers in (np.cumsum(keys), counts)] for keys, counts in map(unpacked_planes, (k.as_py() for k in rows["keys"]))]
        summary = Summary(sum(int(counts.sum()) for _, counts in held) * ROOM // least + 1)
        for keys, counts in held:
            summary.merge(keys, counts)
        frequent = summary.frequent(least)
        # Both are in order, so each key is looked up; sorting them together would take every chunk through all frequent keys.
        alive = [np.searchsorted(frequent, keys, "right") > np.searchsorted(frequent, keys) for keys, _ in held]
        alive = [zstandard.compress(np.packbits(bits).tobytes(), 1) for bits in alive]
        return pa.table([rows["chunk"], rows["part"], pa.array(alive, pa.binary())], schema=schema)

    return counts.groupBy("part").applyInArrow(survive, "chunk long, part int, alive binary")


def exact_counts(chunks: DataFrame, survivors: DataFrame, longest: int, least: int, parts: int) -> DataFrame:
    """Count the surviving phrases word by word and keep the frequent ones: lang, phrase, size, a."""
    schema = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("phrases", pa.binary()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, words, tokens, pieces in chunk_rows(batches):
            found = [(starts, places(keys, parts)) for starts, keys in phrase_keys(row["lang"], words, tokens, pieces, longest)]
            numbers = distinct(np.concatenate([n for _, n in found]))
            bounds = part_bounds(numbers)[1]
            bits = [np.frombuffer(zstandard.decompress(s["alive"]), np.uint8) for s in row["survivors"]]
            alive = numbers[np.concatenate([np.unpackbits(x, count=b - a) for x, a, b in zip(bits, bounds, bounds[1:])]).astype(bool)]
            phrases, counts, where = [], [], []
            for size, (starts, numbers) in enumerate(found, 1):
                left = np.isin(numbers, alive)
                starts, numbers = starts[left], numbers[left]
                codes = tokens[starts]
                for i in range(1, size):  # number the phrases so far, then add a word
                    codes = np.unique(codes, return_inverse=True)[1] * len(words) + tokens[starts + i]
                _, first, times = np.unique(codes, return_index=True, return_counts=True)
                phrases.append(pc.binary_join_element_wise(*[words.take(pa.array(tokens[starts[first] + i])) for i in range(size)], pa.scalar(" ", pa.large_string())))
                counts.append(times)
                where.append(numbers[first] >> 32 << 32)
            where = np.concatenate(where)
            order = np.argsort(where, kind="stable")
            held, bounds = part_bounds(where[order])
            if held:
                counts = np.concatenate(counts)[order]
                packs = [packed(in_planes(counts[a:b])) for a, b in zip(bounds, bounds[1:])]
                lines = as_lines(pa.concat_arrays(phrases).take(pa.array(order)), bounds)
                yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(held), pa.string()), pa.array(held, pa.int32()), pa.array(lines, pa.binary()), pa.array(packs, pa.binary())], schema=schema)

    def add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        counts = np.concatenate([unpacked_planes(c.as_py())[0] for c in rows["counts"]])
        sums = pa.table({"phrase": from_lines(*rows["phrases"].to_pylist()), "a": counts}).group_by("phrase", use_threads=False).aggregate([("a", "sum")])
        sums = sums.filter(pc.greater_equal(sums["a_sum"], least))
        return pa.table({"lang": pa.repeat(key[0].cast(pa.string()), len(sums)), "phrase": sums["phrase"].cast(pa.string()), "a": sums["a_sum"]})

    by_chunk = survivors.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("part", "alive"))).alias("survivors"))
    rows = chunks.select("chunk", "lang", "words", "tokens").join(by_chunk, "chunk").drop("chunk")
    packs = rows.mapInArrow(count, "lang string, part int, phrases binary, counts binary")
    found = packs.groupBy("lang", "part").applyInArrow(add, "lang string, phrase string, a long")
    return found.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "a")


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times in a language, and each language's number of words."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_TEXT + 1)
    # Each step is written by itself, so that its shuffle files are gone before the next one.
    work = corpus.Workspace(docs.sparkSession, "phrases")
    chunks = work.stored(split_chunks(docs).withColumn("chunk", F.monotonically_increasing_id()))
    survivors = work.stored(surviving_keys(phrase_counts(chunks, longest, parts), least))
    found = work.stored(exact_counts(chunks, survivors, longest, least, parts))
    totals = work.stored(chunks.groupBy("lang").agg(F.sum("n").alias("n")))
    work.remove(chunks, survivors)
    return found, totals


def joined_words(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def scored(frequent: DataFrame) -> DataFrame:
    """Candidates with their lowest-scoring cut: lang, phrase, size, a, l, r, score."""
    cuts = frequent.where("size > 1").withColumn("words", F.split("phrase", " ")).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "size", "a", "k", joined_words(1, F.col("k")).alias("head"), joined_words(F.col("k") + 1, F.col("size")).alias("rest"))
    part = lambda text, count: frequent.select("lang", F.col("phrase").alias(text), F.col("a").alias(count))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumn("phrase", F.concat_ws(" ", "head", "rest"))
    # Products of three counts pass 64 bits; division of whole decimals is exact.
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "size", "a").agg(lowest).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score")


def without_parts(candidates: DataFrame, longest: int, share: int) -> DataFrame:
    """Drop candidates inside a longer one that has at least ``share`` percent of their count."""
    spans = [(start, size) for size in range(2, longest) for start in range(1, longest - size + 2)]
    if not spans:
        return candidates
    inner = F.array(*[F.when(F.col("size") >= max(size + 1, start + size - 1), joined_words(start, size)) for start, size in spans])
    inside = candidates.withColumn("words", F.split("phrase", " ")).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.where("phrase is not null").groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = candidates.join(inside, ["lang", "phrase"], "left")
    return kept.where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))).drop("longer")


def first_rows(rows: DataFrame, group: str, order: list[Column], count: int, name: str) -> DataFrame:
    """Each group's first rows with their rank, narrowed down in slices so that no task sorts a whole large group."""
    rows = corpus.stored(rows, "phrases")
    while (slices := rows.count() // (50 * count)) > 1:
        in_slice = Window.partitionBy(group, F.pmod(F.xxhash64(*rows.columns), F.lit(slices))).orderBy(*order)
        rows = corpus.stored(rows.withColumn(name, F.row_number().over(in_slice)).where(F.col(name) <= count).drop(name), "phrases")
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")
    return rows.withColumn(name, rank).where(F.col(name) <= count)


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, count: int = 2000) -> DataFrame:
    """Each language's phrases of 2 to ``longest`` words with the strongest tie between their parts.

    Words are runs without blanks in pieces of lower-cased (A-Z) text that end
    at punctuation and line breaks. A phrase counts from ``least`` occurrences
    (a) on. Its score is a million times a * a / (l * r), rounded down, where l
    and r are the counts of the two parts at the cut with the lowest score.
    Phrases inside a longer one with ``share`` percent of their count are left
    out. Returns up to ``count`` rows a language by score, a and phrase: lang,
    rank, phrase, a, l, r, n (words in the language) and score. A missing lang
    is ``und``, a missing text empty; repeated rows count each time; other
    columns are ignored.
    """
    frequent, totals = frequent_phrases(docs, longest, least)
    candidates = without_parts(scored(frequent), longest, share)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = first_rows(candidates, "lang", order, count, "rank")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_phrase_mining(spark: SparkSession, base_dir: str) -> DataFrame:
    return mine_phrases(corpus.read_documents(spark, base_dir))

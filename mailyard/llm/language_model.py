"""Language-model scores from a hierarchical Pitman-Yor model.

Each preceding word is a restaurant whose customers are the words that follow
it; all share one parent, the restaurant of words as such, whose own parent is
an even choice. Seatings are drawn by Gibbs sampling and the predictive
probabilities of several draws are averaged.

Pairs of a word and the one before it are spread over a grid of buckets, by the
hash of the word in one direction and of the one before it in the other. So the
many pairs of a common word are spread too, yet only one row and one column of
buckets have to know the word. A batch of documents asks for each
of its pairs once, with its count. In every sweep the buckets seat the
customers of their pairs; the tables are then summed per word, as a restaurant
and as a dish, in shards by the word's hash, which seat the parent's customers
and return each bucket the words it uses. Only four sums reach the driver.
Each sweep's tables are removed once the next sweep's are written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import corpus

ODD = np.uint64(0x9E3779B97F4A7C15)
DISCOUNT, STRENGTH = 0.8, 5.0
BURN_IN, KEPT = 2, 3
# Numbers that stand in a shard's place for a bucket's own rows.
SEATING, CHANCES = -1, -2
PARTS = "batch string, bucket int, used binary, pairs binary, counts binary, places binary, doc_ids binary, known_ids binary, sizes binary, numbers binary, homes binary"
COLUMNS = [c.split()[0] for c in PARTS.split(", ")]
SUMS = "bucket int, shard int, used binary, sums binary"
TOTALS = "bucket int, shard int, sums binary, tokens long, words long, tables long, parent_tables long"


def pack(values: np.ndarray) -> bytes:
    """An array as compressed byte planes, its item type first."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T)
    return values.dtype.str.encode().ljust(4) + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    kind = np.dtype(packed[:4].decode().strip())
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed[4:]), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def token_hashes(text: str) -> np.ndarray:
    """Hashes of the text's words, A-Z in lower case, and of the end."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, [*words, b""]), np.uint64, len(words) + 1)


def places_by_hash(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` even ranges each hash is in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def homes(words: np.ndarray, before: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each pair, of a grid whose row the word decides and whose column the one before it."""
    columns = math.isqrt(buckets)
    return places_by_hash(words, buckets // columns) * columns + places_by_hash(before * ODD, columns)


def packed_pairs(words: np.ndarray, before: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct hashes in use, and the places among them of the ascending words, as steps, and of those before."""
    used, places = np.unique(np.concatenate([words, before]), return_inverse=True)
    places = places.reshape(2, -1)
    places[0] = np.diff(places[0], prepend=0)
    return pack(np.diff(used, prepend=np.uint64(0))), pack(places.astype(np.uint32))


def unpacked_pairs(pairs: bytes) -> np.ndarray:
    places = unpack(pairs).astype(np.int64).reshape(2, -1)
    places[0] = np.cumsum(places[0])
    return places


def unpacked_hashes(used: bytes) -> np.ndarray:
    return np.cumsum(unpack(used), dtype=np.uint64)


def neighbours(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a word's number and the one before it, as one number each, and every token's place among them.

    Every text closes with an end, so rolling puts an end before each text.
    """
    return np.unique(numbers * (numbers.max() + 1) + np.roll(numbers, 1), return_inverse=True)


def batch_rows(batch: str, docs: list[tuple[int | None, bool, np.ndarray]], buckets: int) -> pd.DataFrame:
    """The rows of one batch: its distinct pairs and training counts by bucket, and in bucket -1 its documents."""
    words, numbers = np.unique(np.concatenate([t for _, _, t in docs]), return_inverse=True)
    pairs, places = neighbours(numbers)
    sizes = np.array([len(t) for _, _, t in docs], np.uint32)
    counts = np.bincount(places[np.repeat([learn for _, learn, _ in docs], sizes)], minlength=len(pairs)).astype(np.uint32)
    word, before = words[pairs // len(words)], words[pairs % len(words)]
    bucket = homes(word, before, buckets)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [
        (batch, b, *packed_pairs(word[order[i:j]], before[order[i:j]]), pack(counts[order[i:j]]), *[None] * 6)
        for b, (i, j) in enumerate(zip(ends, ends[1:]))
        if i < j
    ]
    doc_ids = np.array([i or 0 for i, _, _ in docs], np.int64)
    known = np.array([i is not None for i, _, _ in docs], np.uint8)
    documents = (pack(doc_ids), pack(known), pack(sizes), pack(numbers.astype(np.uint32)), pack(bucket.astype(np.uint32)))
    return pd.DataFrame([*rows, (batch, -1, None, None, None, None, *documents)], columns=COLUMNS)


def count_batches(docs: DataFrame, learn: Column, buckets: int, batch_tokens: int) -> DataFrame:
    """Cut the documents into batches and return their parts.

    Batches are named by partition and number, so a task that runs again gives them the same names.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, tokens, done = [], 0, 0
        partition = TaskContext.get().partitionId()
        for batch in batches:
            for doc_id, learn, text in zip(batch["doc_id"], batch["learn"], batch["text"]):
                held.append((None if pd.isna(doc_id) else int(doc_id), bool(learn), token_hashes(text)))
                tokens += len(held[-1][2])
                if tokens >= batch_tokens:
                    yield batch_rows(f"{partition}-{done}", held, buckets)
                    held, tokens, done = [], 0, done + 1
        if held:
            yield batch_rows(f"{partition}-{done}", held, buckets)

    texts = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), corpus.whole_text().alias("text"))
    return texts.mapInPandas(count, PARTS)


def merge_batches(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    """A bucket's distinct pairs with their counts, and for each batch the places of its pairs among them.

    The documents of a batch, in bucket -1, stay as they are.
    """
    if key[0] < 0:
        return parts
    hashes = [unpacked_hashes(u) for u in parts["used"]]
    used, names = np.unique(np.concatenate(hashes), return_inverse=True)
    named = np.split(names, np.cumsum([len(h) for h in hashes])[:-1])
    asked = [n[unpacked_pairs(p)] for n, p in zip(named, parts["pairs"])]
    words, before = np.concatenate(asked, 1)
    pairs, places = np.unique(words * len(used) + before, return_inverse=True)
    counts = np.bincount(places, np.concatenate([unpack(c) for c in parts["counts"]]), len(pairs)).astype(np.int64)
    rows = [(None, key[0], *packed_pairs(used[pairs // len(used)], used[pairs % len(used)]), pack(counts), None)]
    # A batch's pairs are in the same order as all pairs, so its places only rise.
    steps = [np.diff(p, prepend=0).astype(np.uint32) for p in np.split(places, np.cumsum([a.shape[1] for a in asked])[:-1])]
    rows += [(b, key[0], None, None, None, pack(p)) for b, p in zip(parts["batch"], steps)]
    return pd.DataFrame([r + (None,) * 5 for r in rows], columns=COLUMNS)


def seat(customers: np.ndarray, new_table: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Tables taken by each dish's customers, seated one after the other.

    ``new_table`` is a new table's weight. From the 32nd customer on several
    are seated at once, at most a sixteenth of those already there.
    """
    tables = (customers > 0).astype(np.float64)
    order = np.argsort(-customers, kind="stable")
    sizes, seated = customers[order], 1
    while True:
        waiting = order[: np.searchsorted(-sizes, -seated)]
        if not len(waiting):
            return tables
        together = np.minimum(max(1, seated // 16), customers[waiting] - seated)
        weight = new_table[waiting]
        tables[waiting] += draw.binomial(together.astype(np.int64), weight / (weight + seated - DISCOUNT * tables[waiting]))
        seated += max(1, seated // 16)


class Totals:
    """Sums over all words: training tokens, distinct words, tables of all restaurants, tables of their parent."""

    def __init__(self, totals: DataFrame):
        row = totals.agg(*[F.sum(c) for c in ("tokens", "words", "tables", "parent_tables")]).first()
        self.tokens, self.words, self.tables, self.parent_tables = (n or 0 for n in row)

    @property
    def even(self) -> float:
        """The weight of a new table in the parent restaurant."""
        return (STRENGTH + DISCOUNT * self.parent_tables) / (self.words + 1)


class Bucket:
    """The distinct pairs of one bucket, with what is known of their words."""

    def __init__(self, merged: pd.DataFrame):
        row = merged[merged["batch"].isna()].iloc[0]
        self.used = unpacked_hashes(row["used"])
        self.word, self.before = unpacked_pairs(row["pairs"])
        self.customers = unpack(row["counts"]).astype(np.float64)

    def learn(self, rows: pd.DataFrame, given: Totals) -> None:
        """Take a sweep's result: the shards' sums, in order, for the words in use; the seating; the chances so far."""
        sums = {shard: unpack(packed) for shard, packed in zip(rows["shard"], rows["sums"])}
        self.tables, self.chances = sums.pop(SEATING), sums.pop(CHANCES, np.float32(0))
        self.counts, tables, served, parent_tables = np.concatenate([sums[k].reshape(4, -1) for k in sorted(sums)], 1)
        parent = (served - DISCOUNT * parent_tables + given.even) / (STRENGTH + given.tables)
        # What a restaurant leaves to its parent, times the parent's probability of the word.
        self.shared = (STRENGTH + DISCOUNT * tables)[self.before] * parent[self.word]

    def added_chances(self) -> np.ndarray:
        """The predictive probability of each pair's word after the one before it, added to those of earlier draws."""
        chances = (self.customers - DISCOUNT * self.tables + self.shared) / (STRENGTH + self.counts[self.before])
        return (self.chances + chances).astype(np.float32)

    def sums(self, number: int, tables: np.ndarray, shards: int, chances: np.ndarray | None = None) -> pd.DataFrame:
        """Per word in use its count, its tables as a restaurant and as a dish, by shard; also the seating and the chances."""
        size = len(self.used)
        sums = [(self.word, self.customers), (self.before, tables), (self.word, tables)]
        sums = np.stack([np.bincount(at, values, size) for at, values in sums]).astype(np.int64)
        ends = np.searchsorted(places_by_hash(self.used, shards), np.arange(shards + 1))
        rows = [
            (number, k, pack(np.diff(self.used[i:j], prepend=np.uint64(0))), pack(sums[:, i:j]))
            for k, (i, j) in enumerate(zip(ends, ends[1:]))
            if i < j
        ]
        rows.append((number, SEATING, None, pack(tables.astype(np.int64))))
        if chances is not None:
            rows.append((number, CHANCES, None, pack(chances)))
        return pd.DataFrame(rows, columns=["bucket", "shard", "used", "sums"])


def sweep(
    work: corpus.Workspace, merged: DataFrame, before: tuple[DataFrame, DataFrame, Totals] | None, shards: int, number: int
) -> tuple[DataFrame, DataFrame, Totals]:
    """Seat all customers anew, given the sweep before; at first there is one table for every pair and word.

    Returns the buckets' seatings, the words' sums for each bucket, and the
    totals. If the sweep before is a draw to keep, its probabilities are added up.
    """
    pairs = merged.where("batch is null")

    def first(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bucket = Bucket(rows)
        return bucket.sums(key[0], (bucket.customers > 0).astype(np.float64), shards)

    def again(key: tuple, rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        bucket = Bucket(rows)
        bucket.learn(sums, given)
        chances = bucket.added_chances() if number - 1 > BURN_IN else None
        return bucket.sums(key[0], seat(bucket.customers, bucket.shared, np.random.default_rng([number, 0, key[0]])), shards, chances)

    def add_up(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("bucket")
        asked = [unpacked_hashes(u) for u in parts["used"]]
        used, places = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.concatenate([unpack(s).reshape(3, -1) for s in parts["sums"]], 1)
        counts, tables, served = (np.bincount(places, values, len(used)) for values in sums)
        if given is None:
            parent_tables = (served > 0).astype(np.float64)
        else:
            parent_tables = seat(served, np.full(len(used), given.even), np.random.default_rng([number, 1, key[0]]))
        found = np.stack([counts, tables, served, parent_tables]).astype(np.int64)
        ends = np.cumsum([len(a) for a in asked])[:-1]
        answers = pd.DataFrame({"bucket": parts["bucket"].to_numpy(), "shard": key[0], "sums": [pack(found[:, p]) for p in np.split(places, ends)]})
        totals = {"tokens": counts.sum(), "words": (counts > 0).sum(), "tables": served.sum(), "parent_tables": parent_tables.sum()}
        for name, value in totals.items():  # once per shard
            answers[name] = np.where(np.arange(len(answers)) == 0, int(value), 0)
        return answers

    if before is None:
        given, seated = None, pairs.groupBy("bucket").applyInPandas(first, SUMS)
    else:
        given = before[2]
        seated = pairs.groupBy("bucket").cogroup(sweep_result(before).groupBy("bucket")).applyInPandas(again, SUMS)
    seated = work.stored(seated)
    totals = work.stored(seated.where("shard >= 0").groupBy("shard").applyInPandas(add_up, TOTALS))
    drawn = Totals(totals)
    if before is not None:
        work.remove(*before[:2])
    return seated, totals, drawn


def sweep_result(swept: tuple[DataFrame, DataFrame, Totals]) -> DataFrame:
    """What the next step needs of a sweep: each bucket's own rows and the sums of its words."""
    seated, totals, _ = swept
    return seated.where("shard < 0").select("bucket", "shard", "sums").union(totals.select("bucket", "shard", "sums"))


def score_texts(docs: DataFrame, learn: Column, bucket_bytes: int = 16 << 20, batch_tokens: int = 1 << 21) -> DataFrame:
    """Score every whole text with a model of the documents where ``learn`` holds.

    Returns one row per input row: doc_id, n_tokens (words and the end),
    n_known (tokens that occur in training), train_tokens, base_score (log10
    probability by single-word counts with 0.1 added) and score (by this
    model). Missing and empty texts are just an end. Without training
    documents every word is equally unlikely. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / bucket_bytes))
    buckets = math.isqrt(buckets) * math.ceil(buckets / math.isqrt(buckets))  # whole rows of the grid
    work = corpus.Workspace(docs.sparkSession, "language_model")
    parts = count_batches(docs, learn, buckets, batch_tokens)
    alone = F.when(F.col("bucket") < 0, F.col("batch"))
    parts = work.stored(parts.groupBy("bucket", alone).applyInPandas(merge_batches, PARTS))
    merged = parts.where("bucket >= 0").select("bucket", "batch", "used", "pairs", "counts", "places")
    batches = parts.where("bucket < 0").select("batch", "doc_ids", "known_ids", "sizes", "numbers", "homes")
    swept = None
    for number in range(BURN_IN + KEPT + 1):
        swept = sweep(work, merged, swept, buckets, number)
    drawn = swept[2]

    def answer(key: tuple, merged: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        bucket = Bucket(merged)
        bucket.learn(sums, drawn)
        chance = bucket.added_chances().astype(np.float64)
        score = np.log10(chance / KEPT).astype(np.float32)
        counts = bucket.counts[bucket.word]
        batches = merged[merged["batch"].notna()]
        places = [np.cumsum(unpack(p), dtype=np.int64) for p in batches["places"]]
        return pd.DataFrame(
            {
                "batch": batches["batch"].to_numpy(),
                "bucket": key[0],
                "scores": [pack(score[p]) for p in places],
                "counts": [pack(counts[p]) for p in places],
            }
        )

    def add_up(batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("bucket")
        row = batch.iloc[0]
        places, sizes = neighbours(unpack(row["numbers"]).astype(np.int64))[1], unpack(row["sizes"]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        # The buckets' answers follow each other; this takes them back to the order of the batch's pairs.
        back = np.argsort(np.argsort(unpack(row["homes"]), kind="stable"))
        counts = np.concatenate([unpack(c) for c in answers["counts"]])[back].astype(np.float64)
        scores = np.concatenate([unpack(s) for s in answers["scores"]])[back].astype(np.float64)
        base = np.log10((counts + 0.1) / (drawn.tokens + 0.1 * (drawn.words + 1)))
        sums = {"base_score": base, "score": scores, "n_known": (counts > 0).astype(np.int64)}
        doc_ids = pd.array(unpack(row["doc_ids"]), "Int64")
        doc_ids[unpack(row["known_ids"]) == 0] = pd.NA
        return pd.DataFrame({"doc_id": doc_ids, "n_tokens": sizes} | {k: np.add.reduceat(v[places], starts) for k, v in sums.items()})

    answers = work.stored(
        merged.groupBy("bucket")
        .cogroup(sweep_result(swept).groupBy("bucket"))
        .applyInPandas(answer, "batch string, bucket int, scores binary, counts binary")
    )
    work.remove(*swept[:2])
    scored = (
        batches.groupBy("batch")
        .cogroup(answers.groupBy("batch"))
        .applyInPandas(add_up, "doc_id long, n_tokens long, base_score double, score double, n_known long")
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(drawn.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """A tenth of the documents, by the checksum of their id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 == 0, F.lit(False))


def run_language_model(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = score_texts(corpus.read_documents(spark, base_dir), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

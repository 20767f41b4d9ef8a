"""Byte-pair encoding and decoding with a given vocabulary.

A word's symbols form a doubly linked list; possible merges wait in a priority
queue by rank, and entries whose symbols have changed since are skipped. A
word of n symbols takes O(n log n) steps, so a very long one does no harm.
Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import corpus

VOCABULARY = "word_bpe_49k.json"
# What one word's pieces are; white space never reaches it.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
# str.split() also splits at these separators, which are not white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACES = regex.compile(r"\p{White_Space}+")
# Words that each Python worker remembers, about 80 MB, and the longest that is.
MOST_WORDS, LONGEST_WORD = 400_000, 64
# Documents returned at a time.
SLICE = 500


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str]:
    """The text's words, separated by Unicode white space."""
    return [w for w in SPACES.split(text) if w] if SEPARATORS.search(text) else text.split()


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or for others the next from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def merge_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Apply merges by rank, the leftmost first among equals, until none is left."""
    n, rank_of = len(symbols), ranks.get
    # Neighbours of each symbol; the end marker at n (also reached as -1) merges with nothing.
    before, after = list(range(-1, n)), list(range(1, n + 2))
    symbols = [*symbols, None]
    # Rank and place in one number, so the queue compares integers.
    waiting = [r * n + i for i, r in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if r is not None]
    heapq.heapify(waiting)
    while waiting:
        rank, i = divmod(heapq.heappop(waiting), n)
        j = after[i]
        if rank_of((symbols[i], symbols[j])) != rank:
            continue  # one of the two has merged with another since
        symbols[i] += symbols[j]
        symbols[j] = None
        h, k = before[i], after[j]
        after[i], before[k] = k, i
        if (r := rank_of((symbols[h], symbols[i]))) is not None:
            heapq.heappush(waiting, r * n + h)
        if (r := rank_of((symbols[i], symbols[k]))) is not None:
            heapq.heappush(waiting, r * n + i)
    return [s for s in symbols if s]


class Encoder(dict):
    """Maps a word to its packed ids (32-bit little-endian), remembering common words."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        self.ids = dict(model["model"]["vocab"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["model"]["merges"])}
        self.end = model["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.strings = {i: s for s, i in {**self.ids, **self.special}.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(PIECES)
        self.bytes = byte_symbols()

    def __missing__(self, word: str) -> bytes:
        parts = [word] if word.isalpha() else [p for p in self.at_special.split(word) if p]
        if parts == [word] and word not in self.special:
            # Each letter is lower-cased by itself, so a final sigma isn't special.
            lower = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            parts = [lower] if lower.isascii() and lower.isalpha() else self.pieces.findall(lower)
        packed = self.encode_piece(word) if parts == [word] else b"".join([self[p] for p in parts])
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode_piece(self, piece: str) -> bytes:
        if piece in self.special:
            return struct.pack("<I", self.special[piece])
        symbols = list(piece) if piece.isascii() and piece.isprintable() else [self.bytes[b] for b in piece.encode()]
        symbols[-1] += self.end
        ids = [self.ids[s] for s in merge_symbols(symbols, self.ranks)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join([self[w] for w in split_words(text)])

    def decode(self, packed: bytes) -> str:
        return " ".join([self.strings[i] for i in memoryview(packed).cast("I")])


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(vocabulary)


def read_vocabulary(spark: SparkSession, path: str):
    """The vocabulary file, read once on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text with the vocabulary file at ``path``, and decode it again.

    Returns doc_id, n_tokens, ids (packed, 32-bit little-endian) and decoded
    (the vocabulary's strings, separated by spaces). A missing or empty text
    has no tokens. Repeated rows are each encoded; other columns are ignored.
    """
    vocabulary = read_vocabulary(docs.sparkSession, path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = encoder(vocabulary.value)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch[at : at + SLICE]
                ids = [model.encode(t) for t in part["text"]]
                sizes = [len(i) // 4 for i in ids]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_tokens": sizes, "ids": ids, "decoded": [model.decode(i) for i in ids]})

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), corpus.whole_text().alias("text"))
    encoded = texts.mapInPandas(encode, "doc_id string, n_tokens long, ids binary, decoded string")
    return encoded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``, the text of its packed ``ids``; missing ids stay missing."""
    vocabulary = read_vocabulary(encoded.sparkSession, path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        model = encoder(vocabulary.value)
        return pd.Series([None if i is None else model.decode(i) for i in ids], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of each document's packed ids and decoded text."""
    return encode_documents(docs, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def run_bpe_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    return encoding_digests(corpus.read_documents(spark, base_dir), vocabulary_path())

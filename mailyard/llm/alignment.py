"""Alignment of two tokenizers: which tokens of the one cover the text of which tokens of the other.

Both libraries say where their tokens end: tokenizers in characters,
sentencepiece in bytes. These spans are coarse: a token that holds part of a
character has the span of the whole one. Where a word has such characters, the
decoded bytes of its tokens give the exact ends. Places where tokens of both
end cut the text into groups, and a group links all its tokens.

Neither tokenizer joins text across a single space between two words, so each
distinct word is encoded once in a chunk of text. How often two ids are linked
is counted over the corpus; a chunk gets back the counts of its own pairs only.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mailyard.llm import corpus
from mailyard.llm.bpe import byte_symbols, vocabulary_path
from mailyard.llm.chunks import distinct, packed, spread, text_chunks, unpacked

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A single space between two words.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
# Words that a worker remembers from one chunk to the next, about 300 bytes each.
MOST_WORDS = 300_000
DOC = pa.struct(
    [("doc_id", pa.string()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64())]
    + [("groups_sha256", pa.string()), ("n_words", pa.int64())]
)
PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64())])
CHUNK_SCHEMA = pa.schema([("docs", pa.list_(DOC)), ("words", pa.binary()), ("links", pa.binary()), ("pairs", pa.list_(PAIR))])
DOC_FIELDS = "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
CHUNK_FIELDS = f"docs array<struct<{DOC_FIELDS}, n_words long>>, words binary, links binary, pairs array<struct<a int, b int, docs long>>"


class Aligner:
    """Aligns distinct words and remembers them by number."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.first = Tokenizer.from_str(byte_level)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=pieces)
        of_symbol = {s: b for b, s in enumerate(byte_symbols())}
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        first = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            first[i] = bytes(of_symbol[s] for s in token if s in of_symbol)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        second = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        # Bytes and their number for each id, and the id as text before each mark.
        self.bytes, self.lengths = (first, second), [np.array([*map(len, x)]) for x in (first, second)]
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(first), len(second)))]
        self.name_lengths = np.array([*map(len, self.names)])
        self.forget()

    def forget(self) -> None:
        """Words by number: their groups as text (None if the tokens don't give back the word), sizes and links."""
        self.numbers, self.groups, self.sizes, self.links = {}, [], np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Align words not seen before: as one text, but for those with white space at an end."""
        self.align([w for w in words if w == w.strip()])
        for word in words:
            if word != word.strip():
                self.align([word])

    def align(self, words: list[str]) -> None:
        if not words:
            return
        text = " " + " ".join(words)
        found, pieces = self.first.encode(text, add_special_tokens=False), self.second.encode(text[1:], return_type="proto").pieces
        ids = np.array(found.ids), np.fromiter((p.id for p in pieces), np.int64, len(pieces))
        if any(b"".join(map(of.__getitem__, i.tolist())) != text.encode() for of, i in zip(self.bytes, ids)):
            if len(words) > 1:  # find the word at fault
                self.align(words[: len(words) // 2])
                self.align(words[len(words) // 2 :])
            else:
                self.remember(words, [None], np.zeros((1, 4), np.int64), np.zeros(0, np.int64))
            return
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        char_ends = np.cumsum(1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))
        spans = char_ends[np.array(found.offsets)[:, 1] - 1], np.fromiter((p.end + 1 for p in pieces), np.int64, len(pieces))
        ends = [exact_ends(span, of[i]) for span, of, i in zip(spans, self.lengths, ids)]
        shared = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(shared, e) for e in ends]
        in_group = [np.bincount(g, minlength=len(shared)) for g in group]
        # Each word's last group, tokens and links.
        word_ends = char_ends[np.cumsum([len(w) + 1 for w in words]) - 1]
        n_groups = np.searchsorted(shared, word_ends) + 1
        n_links = np.cumsum(in_group[0] * in_group[1])[n_groups - 1]
        sizes = [np.searchsorted(ends[0], word_ends) + 1, np.searchsorted(ends[1], word_ends) + 1, n_groups, n_links]
        partners = in_group[1][group[0]]
        links = np.repeat(ids[0], partners) << 32 | ids[1][spread((np.cumsum(in_group[1]) - in_group[1])[group[0]], partners)]
        self.remember(words, self.written(ids, group, n_groups), np.diff(np.stack(sizes, axis=1), axis=0, prepend=0), links)

    def written(self, ids: tuple[np.ndarray, np.ndarray], group: list[np.ndarray], n_groups: np.ndarray) -> list[str]:
        """Every word's groups as ``a1,a2|b1;``."""
        last = [np.append(g[1:] != g[:-1], True) for g in group]
        codes = np.concatenate([i + len(self.names) // 3 * (mark * end) for i, mark, end in zip(ids, (1, 2), last)])
        in_order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        of_group = np.concatenate(group)[in_order]
        codes = codes[in_order]
        text, stops = "".join(map(self.names.__getitem__, codes.tolist())), np.cumsum(self.name_lengths[codes])
        stops = stops[np.searchsorted(of_group, n_groups) - 1].tolist()
        return [text[a:b] for a, b in zip([0, *stops], stops)]

    def remember(self, words: list[str], groups: list[str | None], sizes: np.ndarray, links: np.ndarray) -> None:
        self.numbers.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        self.sizes, self.links = np.concatenate([self.sizes, sizes]), np.concatenate([self.links, links])

    def chunk(self, doc_ids: list, texts: list[str]) -> dict:
        """A chunk of texts as one row: its documents, their words by number, each word's links, and all pairs."""
        if len(self.groups) > MOST_WORDS:
            self.forget()
        digests, words = [], []
        for at in range(0, len(texts), 200):
            split = [BETWEEN_WORDS.split(t) if t else [] for t in texts[at : at + 200]]
            self.learn(sorted({w for ws in split for w in ws}.difference(self.numbers)))
            for found in split:
                numbers = [*map(self.numbers.__getitem__, found)]
                groups = [*map(self.groups.__getitem__, numbers)]
                if None in groups:
                    numbers, groups = [], []
                digests.append(hashlib.sha256("".join(groups)[:-1].encode()).hexdigest() if groups else "")
                words.append(np.array(numbers, np.int64))
        n_words = np.array([*map(len, words)], np.int64)
        used, words = np.unique(np.concatenate([np.zeros(0, np.int64), *words]), return_inverse=True)
        sizes, first_link = self.sizes[used], (np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3])[used]
        pairs, links = np.unique(self.links[spread(first_link, sizes[:, 3])], return_inverse=True)
        # Documents that hold each pair: each document's different words first, then their different pairs.
        held = distinct(np.repeat(np.arange(len(texts)), n_words) << 32 | words)
        start, n = (np.cumsum(sizes[:, 3]) - sizes[:, 3])[held & 0xFFFFFFFF], sizes[held & 0xFFFFFFFF, 3]
        in_docs = distinct(np.repeat(held >> 32, n) << 32 | links[spread(start, n)])
        held_by = np.bincount(in_docs & 0xFFFFFFFF, minlength=len(pairs))
        columns = [pa.array(doc_ids, pa.string()), *map(pa.array, sums(sizes.T[:, words], n_words)), pa.array(digests, pa.string()), pa.array(n_words)]
        return {
            "docs": pa.StructArray.from_arrays(columns, fields=list(DOC)),
            "words": packed(words),
            "links": packed(sizes[:, 3], links),
            "pairs": pa.StructArray.from_arrays([(pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), held_by], fields=list(PAIR)),
        }


def exact_ends(span_ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes: at the end of their span, unless that isn't as long as their bytes.

    A token that holds part of a character has the span of the whole
    character; there the lengths of the decoded tokens decide.
    """
    return np.where(np.diff(span_ends, prepend=0) == lengths, span_ends, np.cumsum(lengths))


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each row's sums over neighbouring stretches of the given sizes."""
    return np.diff(np.cumsum(np.pad(values, ((0, 0), (1, 0))), axis=1)[:, np.cumsum(np.pad(sizes, (1, 0)))])


def aligned_chunks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        models = spark.sparkContext.broadcast((first.read(), second.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*models.value)
        for part in text_chunks(batches):
            row = aligner.chunk(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
            listed = [pa.ListArray.from_arrays([0, len(v)], v) if isinstance(v, pa.Array) else pa.array([v]) for v in row.values()]
            yield pa.RecordBatch.from_arrays([v.cast(f.type) for v, f in zip(listed, CHUNK_SCHEMA)], schema=CHUNK_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), corpus.whole_text().alias("text"))
    return texts.mapInArrow(align, CHUNK_FIELDS)


def counted_pairs(chunks: DataFrame) -> DataFrame:
    """Per chunk, the corpus-wide count of each of its pairs, and whether it is the highest of the pair's first id."""
    uses = chunks.select("chunk", F.posexplode("pairs").alias("place", "pair")).select("chunk", "place", "pair.*")
    counts = uses.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    # An id's partners are at most the other vocabulary.
    highest = F.max("count").over(Window.partitionBy("a"))
    counts = corpus.stored(counts.withColumn("best", F.col("count") == highest), "alignment")
    answer = F.collect_list(F.struct("place", "count", "best")).alias("answers")
    return uses.join(counts, ["a", "b"]).groupBy("chunk").agg(answer)


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens that two vocabularies give each whole text.

    ``byte_level`` is a byte-level vocabulary of tokenizers (A), which reads a
    space before the text; ``pieces`` a sentencepiece model (B), which adds one
    itself. Returns one row per input row: doc_id, n_a, n_b (tokens), n_groups,
    n_links (pairs of tokens in one group), n_best (links whose pair is in as
    many documents as any pair of its A id), count_sum (documents that hold the
    pair, summed over links) and groups_sha256 (of ``a1,a2|b1;a3|b2,b3``). A
    missing or empty text, or one that its tokens don't give back, has zeros
    and an empty digest. Repeated rows each count; other columns are ignored.
    """
    chunks = corpus.stored(aligned_chunks(docs, byte_level, pieces).withColumn("chunk", F.monotonically_increasing_id()), "alignment")
    answered = chunks.drop("pairs").join(counted_pairs(chunks), "chunk", "left")
    fields = [(f.name, f.type) for f in DOC if f.name != "n_words"]
    schema = pa.schema(fields + [("n_best", pa.int64()), ("count_sum", pa.int64())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            docs, answers = row.column("docs").flatten(), row.column("answers").flatten()
            place, count, best = (answers.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            of_pair = np.zeros((2, len(place)), np.int64)
            of_pair[:, place] = best, count
            (words, _), (counts, links) = unpacked(row.column("words")[0].as_py()), unpacked(row.column("links")[0].as_py())
            # Sums over the links of a word, then over the words of a document.
            of_doc = sums(sums(of_pair[:, links], counts)[:, words], docs.field("n_words").to_numpy())
            yield pa.RecordBatch.from_arrays([*[docs.field(name) for name, _ in fields], *map(pa.array, of_doc)], schema=schema)

    found = answered.select("docs", "words", "links", "answers").mapInArrow(finish, DOC_FIELDS + ", n_best long, count_sum long")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def run_tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return align_tokenizers(corpus.read_documents(spark, base_dir), vocabulary_path(BYTE_LEVEL), vocabulary_path(PIECES))

"""Token-id files with byte planes.

Documents in ascending doc_id order are encoded and written as files of
fixed-size id blocks. The four bytes of a block's ids are stored apart, as one
plane each, since the high bytes hardly vary, and every plane is compressed
with zstandard. A file ends with an index of its documents and blocks::

    planes ... | index (zstandard, JSON) | length of the index, 8 bytes | MAGIC
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import struct
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailyard.llm import corpus
from mailyard.llm.bpe import LONGEST_WORD, byte_symbols, split_words, vocabulary_path
from mailyard.llm.bpe import PIECES as PIECE_PATTERN
from mailyard.session import new_run_dir

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 18
PIECES = regex.compile(PIECE_PATTERN)
SYMBOLS = dict(enumerate(byte_symbols()))
# Words and pieces that each Python worker remembers, about 200 MB.
MOST_WORDS = 1_000_000
# Texts whose words are numbered together.
SLICE = 2000
FILES = "file string, part int, docs long, tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def file_system(path: str):
    """The pyarrow file system that holds ``path``, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class PlaneWriter:
    """Writes documents' ids to one file; keeps one block in memory."""

    def __init__(self, out, block_ids: int = BLOCK_IDS):
        self.out, self.block_bytes = out, 4 * block_ids
        self.waiting, self.doc_ids, self.sizes, self.planes = bytearray(), [], [], []

    def add(self, doc_id: int | None, packed: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.sizes.append(len(packed) // 4)
        self.waiting += packed
        while len(self.waiting) >= self.block_bytes:
            self.write_block(self.waiting[: self.block_bytes])
            del self.waiting[: self.block_bytes]

    def write_block(self, packed: bytes) -> None:
        planes = np.frombuffer(bytes(packed), np.uint8).reshape(-1, 4).T
        stored = [zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(p).tobytes()) for p in planes]
        self.out.write(b"".join(stored))
        self.planes.append([len(p) for p in stored])

    def close(self) -> None:
        if self.waiting:
            self.write_block(self.waiting)
        index = {"doc_ids": self.doc_ids, "sizes": self.sizes, "planes": self.planes}
        stored = zstandard.ZstdCompressor().compress(json.dumps(index).encode())
        self.out.write(stored + struct.pack("<Q", len(stored)) + MAGIC)


def read_planes(file, size: int) -> Iterator[tuple[int | None, bytes]]:
    """(doc_id, packed ids) of each document of an open file, holding one block and one document at a time."""
    file.seek(size - 16)
    tail = file.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token-id file")
    (length,) = struct.unpack("<Q", tail[:8])
    file.seek(size - 16 - length)
    index = json.loads(zstandard.ZstdDecompressor().decompress(file.read(length)))
    file.seek(0)
    blocks = iter(index["planes"])
    waiting, at = b"", 0
    for doc_id, n in zip(index["doc_ids"], index["sizes"]):
        parts, missing = [], 4 * n
        while missing:
            if at == len(waiting):
                planes = [np.frombuffer(zstandard.ZstdDecompressor().decompress(file.read(k)), np.uint8) for k in next(blocks)]
                waiting, at = np.stack(planes, axis=1).tobytes(), 0
            parts.append(waiting[at : at + missing])
            at += len(parts[-1])
            missing -= len(parts[-1])
        yield doc_id, b"".join(parts)


class WordEncoder(dict):
    """Maps words to packed ids, found by the tokenizers library, for a vocabulary that drops white space.

    The library encodes letters, digits and marks apart, so it is asked only
    once for each such piece, however words combine them.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize
        self.packed = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def has_special(self, word: str) -> bool:
        for special in self.special:
            if special in word:
                return True
        return False

    def pieces(self, word: str) -> list[str]:
        if word.isascii() and word.isalpha():
            return [word.lower()]
        if self.has_special(word):
            return [word]
        if word.isascii():
            return PIECES.findall(word.lower())
        return PIECES.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())

    def learn(self, words: list[str]) -> None:
        """Make sure that all of these words are known."""
        new = {w: self.pieces(w) for w in words if w not in self}
        if len(self) + len(new) > MOST_WORDS:
            self.clear()
            new = {w: self.pieces(w) for w in words}
        others, tokenize, packed = [], self.tokenize, self.packed
        for piece in set(itertools.chain.from_iterable(new.values())):
            if piece in self:
                continue
            if self.has_special(piece):
                others.append(piece)
            else:
                # Already normalised and split, so the library's model can take its bytes' symbols.
                symbols = piece if piece.isascii() and piece.isalnum() else piece.encode().decode("latin-1").translate(SYMBOLS)
                self[piece] = b"".join([packed[t.id] for t in tokenize(symbols)])
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(others, found))
        for word, pieces in new.items():
            self[word] = self[pieces[0]] if len(pieces) == 1 else b"".join([self[p] for p in pieces])


@functools.lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(vocabulary)


def encode_texts(texts: pd.Series, vocabulary: str) -> Iterator[bytes]:
    """Packed ids of each text. Words are numbered in Arrow, so Python sees each distinct one once per slice."""
    encoder = word_encoder(vocabulary)
    for at in range(0, len(texts), SLICE):
        split = pa.array([" ".join(split_words(t)) for t in texts[at : at + SLICE]], pa.large_string())
        lists = pc.split_pattern(split, " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoder.learn(distinct)
        packed = pa.array([encoder[w] for w in distinct], pa.large_binary()).take(words.indices)
        # The ids of all words in order lie in one buffer, so a text is a stretch of it.
        _, ends, ids = packed.buffers()
        bounds = np.frombuffer(ends, np.int64)[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        yield from (ids[a:b].to_pybytes() for a, b in zip(bounds.tolist(), bounds[1:].tolist()))
        for word in distinct:
            if len(word) > LONGEST_WORD:
                encoder.pop(word, None)


def write_token_files(docs: DataFrame, vocabulary_file: str, folder: str, end_id: int = 2) -> DataFrame:
    """Write all documents' ids, ``end_id`` after each, to files in ``folder``.

    Returns one row per file: file, part (its place in doc_id order), docs and
    tokens. A task that is run again writes a file with a new name, and only
    files named in the result count. A missing text is empty; a missing doc_id
    comes first.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        end, writer = struct.pack("<I", end_id), None
        path = f"{folder}/{uuid.uuid4().hex}.ids"
        for batch in batches:
            if writer is None:
                system, local = file_system(path)
                system.create_dir(os.path.dirname(local), recursive=True)
                writer = PlaneWriter(system.open_output_stream(local))
            ids = (None if pd.isna(i) else int(i) for i in batch["doc_id"])
            for doc_id, packed in zip(ids, encode_texts(batch["text"], vocabulary.value)):
                writer.add(doc_id, packed + end)
        if writer:
            writer.close()
            writer.out.close()
            part = TaskContext.get().partitionId()
            yield pd.DataFrame({"file": [path], "part": [part], "docs": [len(writer.sizes)], "tokens": [sum(writer.sizes)]})

    ordered = docs.select("doc_id", corpus.whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return corpus.stored(ordered.mapInPandas(write, FILES), "token_files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read documents back: doc_id, start (ids before it in all files), n_tokens and packed ids."""
    # One row per file, so ordering them in one task is cheap.
    placed = files.withColumn("first", F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["file"], batch["first"]):
                system, local = file_system(path)
                rows, held = [], 0
                with system.open_input_file(local) as file:
                    for doc_id, packed in read_planes(file, file.size()):
                        rows.append((doc_id, start, len(packed) // 4, packed))
                        start, held = start + len(packed) // 4, held + len(packed)
                        if held > 8_000_000:
                            yield document_rows(rows)
                            rows, held = [], 0
                yield document_rows(rows)

    return placed.repartition(max(1, files.count())).mapInPandas(read, DOCUMENTS)


def document_rows(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])
    return frame.astype({"doc_id": "Int64", "start": "int64", "n_tokens": "int64"})


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token-id files, read them back and give each document's place and checksum."""
    files = write_token_files(corpus.read_documents(spark, base_dir), vocabulary_path(), new_run_dir(spark, "token_files"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

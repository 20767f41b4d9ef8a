"""Documents taken a few megabytes of text at a time, shared by operators that pack their tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# Bytes of text that are worked on together; one longer text is taken alone.
CHUNK = 8 << 20


def text_chunks(batches: Iterator[pa.RecordBatch], size: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batches (with a column ``text``) cut into slices of about ``size`` bytes of text."""
    for batch in batches:
        lengths = np.frombuffer(batch.column("text").buffers()[1], np.int32, len(batch) + 1 + batch.column("text").offset)
        ends, at = lengths[batch.column("text").offset :].astype(np.int64), 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, ends[at] + (size or CHUNK), "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers starts[i], starts[i] + 1, ... (counts[i] of them) for every i in turn."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different numbers in order; sorting is several times faster here than np.unique's hash table."""
    ordered = np.sort(numbers)
    return ordered[np.diff(ordered, prepend=ordered[:1] - 1) != 0]


def packed(*numbers: np.ndarray) -> bytes:
    """Lists of numbers, compressed, behind the length of the first."""
    return len(numbers[0]).to_bytes(8, "little") + zstandard.compress(np.concatenate(numbers).astype("<u4").tobytes(), 1)


def unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(zstandard.decompress(data[8:]), "<u4").astype(np.int64)
    return numbers[: int.from_bytes(data[:8], "little")], numbers[int.from_bytes(data[:8], "little") :]

"""Words of whole texts as numpy arrays, for operators that read documents in Arrow batches.

A batch of texts is cut into blocks of a few megabytes, so the working arrays stay small however
many rows a batch has; only a single longer text makes a longer block.  Words are byte ranges of
the UTF-8 text with A-Z lower-cased, each with a 64-bit hash.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 2 << 20
#: Bytes hashed at once, so that only the result is as long as the block.
STEP = 1 << 16

_codes = np.arange(256)
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
#: Words are runs of anything but ASCII white space.
SPACED = ~(((_codes >= 9) & (_codes <= 13)) | (_codes == 32))
#: Words are runs of ASCII letters, digits and characters beyond ASCII.
ALPHANUMERIC = ((_codes >= 48) & (_codes <= 57)) | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

def _power_table(power: int, size: int) -> np.ndarray:
    """The powers 0..size-1 of base**power modulo 2**64; a negative power is one of the inverse."""
    steps = np.full(size, pow(_BASE, power, 1 << 64), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps, out=steps)


# The powers of all positions of a block are products of these and of one power for each STEP.
_POWERS, _INVERSES = _power_table(1, STEP), _power_table(-1, STEP)


class HashIndex:
    """Finds 64-bit hashes in a sorted list of distinct ones.

    A table by the hashes' first bits answers at once, unless several listed ones share a slot.
    """

    BITS = 19

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        slots = (keys >> np.uint64(64 - self.BITS)).astype(np.int64)
        self.slot = np.zeros(1 << self.BITS, np.int32)
        self.slot[slots] = np.arange(len(slots))
        self.crowded = np.bincount(slots, minlength=1 << self.BITS) > 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in the list, or -1."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        slots = (hashes >> np.uint64(64 - self.BITS)).astype(np.int64)
        place = self.slot[slots].astype(np.int64)
        found = self.keys[place] == hashes
        unsure = np.flatnonzero(~found & self.crowded[slots])
        place[unsure] = np.minimum(np.searchsorted(self.keys, hashes[unsure]), len(self.keys) - 1)
        found[unsure] = self.keys[place[unsure]] == hashes[unsure]
        place[~found] = -1
        return place


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any byte range follows, see range_hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    for a, scale in zip(range(0, len(data), STEP), _power_table(STEP, len(data) // STEP + 1)):
        part = sums[a + 1:a + 1 + STEP]
        np.cumsum(_BYTE_VALUES[data[a:a + STEP]] * _POWERS[:len(part)], out=part)
        part *= scale
        part += sums[a]
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent 64-bit hashes of the byte ranges starts..ends."""
    far = _power_table(-STEP, len(sums) // STEP + 1)
    values = sums[ends] - sums[starts]
    values *= _INVERSES[starts & (STEP - 1)]
    values *= far[starts // STEP]
    return mix(values + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an array of texts and the offsets at which each text starts and ends."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def blocks(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = BLOCK_BYTES, rows: int = 4096) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches so that each piece has at most `rows` rows and about `limit` bytes of text.

    Yields the rows, their text bytes and the offsets of the texts.
    """
    for batch in batches:
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
            end = min(max(end, row + 1), row + rows, batch.num_rows)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end


_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_batches_small(spark: SparkSession, limit: int = 2 * BLOCK_BYTES) -> None:
    """From now on, this session hands texts to Python in Arrow batches of about `limit` bytes.

    Both sides hold whole batches in memory, and Spark's own limit allows 64 MB for each.  This is for
    relations that are computed when the caller uses them; for jobs that run at once, see small_batches.
    """
    spark.conf.set(_BATCH_BYTES, str(limit))


@contextmanager
def small_batches(spark: SparkSession, limit: int = 2 * BLOCK_BYTES):
    """Within this context, jobs hand texts to Python in Arrow batches of about `limit` bytes."""
    before = spark.conf.get(_BATCH_BYTES)
    keep_batches_small(spark, limit)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, before)


class Words:
    """The words of a block of texts: byte ranges, hashes, and where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED):
        self.data = LOWER[data]
        inside = kind[self.data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        joined = inside[:-1] & inside[1:] & ~edge[1:-1]     # byte i and i+1 are of one word
        self.starts = np.flatnonzero(inside & ~np.concatenate(([False], joined))[:len(data)])
        self.ends = np.flatnonzero(inside & ~np.concatenate((joined, [False]))[:len(data)]) + 1
        #: Words first[i]..first[i + 1] belong to text i.
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = range_hashes(running_hash(self.data), self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """For each word, the row of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words of each text, and the offsets of each text's hashes.

    A text with fewer words, but not none, has one hash for the whole sequence.
    """
    counts = words.counts()
    n = len(words.hashes)
    full = np.zeros(n, np.uint64)
    scale = np.uint64(0xD6E8FEB86659FD93)
    for k in range(size):
        full[:max(n - k, 0)] *= scale
        full[:max(n - k, 0)] += words.hashes[k:]
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(made)))
    picks = np.repeat(words.first[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    out = full[picks]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[row])
        for word in words.hashes[words.first[row]:words.first[row + 1]]:
            value = np.uint64((int(value) * int(scale) + int(word)) & 0xFFFFFFFFFFFFFFFF)
        out[offsets[row]] = value
    return mix(out), offsets

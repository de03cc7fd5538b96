"""Benchmark decontamination: which words of each document repeat passages of a benchmark.

A benchmark item is cut into windows of thirteen consecutive words (an item with fewer words, but
not none, is one window).  A document holds a window when it has exactly those words in a row, and
every word inside an occurrence is hit.

A window can only occur where each of its shingles (five words, or the whole of a shorter window)
occurs, so one shingle is enough to find candidates: the one that is rarest in the documents, by a
count over all of them.  Where it occurs, its position in the window tells where the window would
start and end; candidates that leave the text drop out, and the rest are compared word by word.

The benchmark is held in blocks of at most `BLOCK_WORDS` words, which bounds what tasks receive;
a larger benchmark takes more passes over the documents.  Null and empty texts have no words.
Items with a null id mark words but are not listed; items that share an id count once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.config import checkpoint_root
from loadsmith.llm.words import ALPHANUMERIC, Words, blocks, mix, text_bytes

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
BLOCK_WORDS = 2_000_000


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words, whatever text they belong to."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    made = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        made *= np.uint64(0xD6E8FEB86659FD93)
        made += hashes[k:len(hashes) - size + 1 + k]
    return mix(made + np.uint64(size))


@dataclass
class Windows:
    """Benchmark windows as word hashes: window i is words[starts[i]:starts[i] + sizes[i]] of item items[i]."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: list

    @classmethod
    def of(cls, ids: list, texts: list) -> Windows:
        words = Words(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
        counts = words.counts()
        made = np.where(counts >= WINDOW_WORDS, counts - WINDOW_WORDS + 1, np.minimum(counts, 1))
        owners = np.repeat(np.arange(len(ids)), made)
        place = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
        return cls(words.hashes, words.first[:-1][owners] + place, np.minimum(counts, WINDOW_WORDS)[owners],
                   [ids[i] for i in owners])

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All shingles of all windows: window, offset in the window, number of words, hash."""
        sizes = np.minimum(self.sizes, SHINGLE_WORDS)
        counts = self.sizes - sizes + 1
        window = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = np.zeros(len(window), np.uint64)
        for size in np.unique(sizes):
            mine = sizes[window] == size
            hashes[mine] = run_hashes(self.words, int(size))[(self.starts[window] + offset)[mine]]
        return window, offset, sizes[window], hashes


class Lookup:
    """Finds which of many hashes belong to a sorted list; a bitmap answers for most of the others."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(keys & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `hashes` that are listed, and their places in the list."""
        at = np.flatnonzero(self.seen[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        found = self.keys[place] == hashes[at]
        return at[found], place[found]


def _shingle_counts(documents: DataFrame, keys: np.ndarray, sizes: list[int]) -> np.ndarray:
    """How often each benchmark shingle occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(keys)

    def count(batches):
        lookup, total = Lookup(shared.value), np.zeros(len(shared.value), np.int64)
        for _, data, offsets in blocks(batches, "text"):
            hashes = Words(data, offsets, ALPHANUMERIC).hashes
            for size in sizes:
                total += np.bincount(lookup.find(run_hashes(hashes, size))[1], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["shingle", "n"])

    found = (documents.select("text").mapInArrow(count, "shingle long, n long")
             .groupBy("shingle").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(len(keys), np.int64)
    counts[found.shingle.to_numpy(np.int64)] = found.n.to_numpy(np.int64)
    return counts


def _rarest_shingles(windows: Windows, documents: DataFrame):
    """For each window that can occur at all, its rarest shingle: sorted by the shingle's hash."""
    window, offset, size, hashes = windows.shingles()
    keys, inverse = np.unique(hashes, return_inverse=True)
    counts = _shingle_counts(documents, keys, np.unique(size).tolist())[inverse]
    order = np.lexsort((offset, counts, window))
    first = order[np.concatenate(([True], window[order][1:] != window[order][:-1]))[:len(order)]]
    first = first[counts[first] > 0]
    return [x[first[np.argsort(hashes[first], kind="stable")]] for x in (hashes, window, offset, size)]


def window_occurrences(words: Words, windows: Windows, lookup: Lookup, keys, owners, offsets, sizes):
    """Where benchmark windows occur in a block of texts: first word, number of words, window."""
    found = []
    for size in np.unique(sizes):
        at, place = lookup.find(run_hashes(words.hashes, int(size)))
        key = lookup.keys[place]
        low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
        at = np.repeat(at, high - low)
        pick = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
        window, start = owners[pick], at - offsets[pick]
        length = windows.sizes[window]
        text = np.searchsorted(words.first, at, "right") - 1
        fits = (sizes[pick] == size) & (start >= words.first[text]) & (start + length <= words.first[text + 1])
        window, start, length = window[fits], start[fits], length[fits]
        same = np.ones(len(window), bool)
        for k in range(WINDOW_WORDS):
            inside = np.flatnonzero(same & (k < length))
            same[inside] = words.hashes[start[inside] + k] == windows.words[windows.starts[window[inside]] + k]
        found.append((start[same], length[same], window[same]))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to every document n_words, hit_words (positions of hit words as [start, end) runs) and items.

    `documents` needs a column text, `benchmark` item_id and text.  Columns of `documents` with the
    names of the new ones are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_words", "hit_words", "items")
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // (2 * block_words)) + 1
    kind = benchmark.schema["item_id"].dataType
    runs = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("hit_words", runs), T.StructField("items", T.ArrayType(kind))])
    result = documents.select("*", F.lit(None).cast("long").alias("n_words"), F.lit(None).cast(runs).alias("hit_words"),
                              F.lit(None).cast(T.ArrayType(kind)).alias("items"))
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        windows = Windows.of([r.item_id for r in rows], [r.text for r in rows])
        shared = spark.sparkContext.broadcast((windows, _rarest_shingles(windows, documents)))
        result = result.mapInArrow(lambda batches, shared=shared: _mark(batches, *shared.value), schema)
        if part + 1 < parts:
            checkpoint_root(spark)
            result = result.checkpoint()
    return result


def _mark(batches, windows: Windows, rarest):
    keys, lookup = rarest[0], Lookup(np.unique(rarest[0]))
    for batch, data, offsets in blocks(batches, "text"):
        words = Words(data, offsets, ALPHANUMERIC)
        start, length, window = window_occurrences(words, windows, lookup, *rarest) if len(keys) else [np.zeros(0, np.int64)] * 3
        before_runs, before_items = (batch.column(batch.schema.get_field_index(c)) for c in ("hit_words", "items"))
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + length, -1)
        texts = np.searchsorted(words.first, start, "right") - 1
        items: dict[int, set] = {}
        for text, item in zip(texts.tolist(), window.tolist()):
            items.setdefault(text, set()).add(windows.items[item])
        hits = set(items) | {i for i in range(batch.num_rows) if before_runs[i].as_py()}
        run_lists, item_lists = [[]] * batch.num_rows, [[]] * batch.num_rows
        inside = np.cumsum(change)
        for row in hits:
            a, b = words.first[row], words.first[row + 1]
            hit = np.zeros(b - a + 2, np.int8)
            hit[1:-1] = inside[a:b] > 0
            for run in before_runs[row].as_py() or ():
                hit[run["start"] + 1:run["end"] + 1] = 1
            edges = np.flatnonzero(np.diff(hit))
            run_lists[row] = [{"start": int(s), "end": int(e)} for s, e in zip(edges[::2], edges[1::2])]
            known = items.get(row, set()) | set(before_items[row].as_py() or ())
            item_lists[row] = sorted(x for x in known if x is not None)
        columns = dict(zip(batch.schema.names, batch.columns))
        columns |= {"n_words": pa.array(words.counts()), "hit_words": pa.array(run_lists, before_runs.type),
                    "items": pa.array(item_lists, before_items.type)}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def n_hit() -> Column:
    """Number of hit words, from hit_words."""
    return F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])


def is_contaminated() -> Column:
    """Whether at least one word in twenty repeats the benchmark."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))

"""Repeated passages: finds every byte that a document shares with an earlier one in a run of 50.

A 50-byte string is removed from a document if it also starts in a document with a smaller id.
All positions are judged on the texts as given; what overlaps is removed as a whole.

Sorting every suffix of the corpus would move each byte many times over.  Instead, suffixes are
taken at anchors: of the 24-byte seeds in a 50-byte string, the one with the smallest hash.  Equal
strings have equal anchors, so comparing the surroundings of anchors misses nothing.

1. Seeds are exchanged as sorted hashes, one per block of texts, to find those that several
   documents have.  All others, most of the text, need no comparison.
2. At the remaining anchors each block sorts the suffixes (with the bytes before the anchor behind
   them), decides what repeats within the block, and sends one of each, front-coded: the length
   shared with the one before, and the rest.
3. Runs that meet in a task are merged by a loser tree that carries the shared lengths along, so a
   prefix that is known to be equal is never compared again.  Neighbours that share a seed are
   compared in all strings around it, and the smallest document id for each goes back.

A passage in many documents is sent once per block, so no task receives all of its places.  Null
texts count as empty.  Rows with a null id are returned with nothing removed; rows that share an
id don't remove from each other.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.llm.words import blocks, keep_batches_small, mix, range_hashes, running_hash

MATCH, SEED = 50, 24
#: Strings that hold a seed start at most this far before it.
BEFORE = MATCH - SEED
CONTEXT = MATCH + BEFORE
_PAD = 0xFF     # never part of UTF-8
#: Text bytes for which seeds and suffixes are dealt to one more group.
GROUP_BYTES = 16 << 20
#: Text bytes per block: what repeats within a block is sent once, so larger ones shuffle less.
BLOCK_BYTES = 4 << 20
#: Positions whose seeds are compared at once; small enough for a processor's cache.
STRETCH = 1 << 16


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The extreme of each run of `width` values; the result is shorter by width - 1."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the seeds that represent the 50-byte strings of each text, and their hashes."""
    n = len(data)
    if n < MATCH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    leaves = np.zeros(n, bool)                  # strings that start here end in another text
    last = (offsets[1:, None] - np.arange(1, MATCH)).ravel()
    leaves[last[last >= 0]] = True
    found = []
    for a in range(0, n - SEED + 1, STRETCH):
        low, end = max(a - BEFORE, 0), min(a + STRETCH, n - SEED + 1)
        start = np.arange(min(end + BEFORE, n - SEED + 1) - low)
        hashes = range_hashes(running_hash(data[low:low + len(start) + SEED - 1]), start, start + SEED)
        least = _extreme(hashes, BEFORE + 1, np.minimum)                    # for strings starting at low, low + 1, ...
        least[leaves[low:low + len(least)]] = 0
        around = np.concatenate((np.zeros(BEFORE, np.uint64), least, np.zeros(BEFORE, np.uint64)))
        chosen = (_extreme(around, BEFORE + 1, np.maximum) == hashes) & (hashes > 0)
        at = np.flatnonzero(chosen[a - low:end - low]) + a - low
        found.append((at + low, hashes[at]))
    at, hashes = map(np.concatenate, zip(*found))
    return at, hashes


def _distinct_pairs(seeds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((rows, seeds))
    seeds, rows = seeds[order], rows[order]
    new = np.concatenate(([True], (seeds[1:] != seeds[:-1]) | (rows[1:] != rows[:-1])))[:len(seeds)]
    return seeds[new], rows[new]


_KEYS = "doc_id long, text_key long"


def _range_starts(groups: int) -> np.ndarray:
    """The hashes at which each of `groups` equal ranges begins, and the end of the last."""
    width = (1 << 64) // groups
    return np.array([i * width for i in range(groups)] + [(1 << 64) - 1], np.uint64)


def _short(seeds: np.ndarray) -> bytes:
    """The last 32 bits of each seed.  Seeds are told apart within a range of hashes, and the number
    of ranges grows with the input, so these are enough; a chance match only costs a comparison."""
    return seeds.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :4].tobytes()


def _long(short: bytes) -> np.ndarray:
    return np.frombuffer(short, "<u4").astype(np.uint64)


def _send_seeds(groups: int):
    """Per block: seeds that several of its documents have (known), and one of each to compare."""
    def send(batches):
        for batch, data, offsets in blocks(batches, "text", BLOCK_BYTES):
            at, seeds = anchors(data, offsets)
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            seeds, rows = _distinct_pairs(seeds, np.searchsorted(offsets, at, "right") - 1)
            first = np.concatenate(([True], seeds[1:] != seeds[:-1]))[:len(seeds)]
            again = np.concatenate((~first[1:], [False]))[:len(seeds)] | ~first
            out = []
            order = np.argsort(rows[again], kind="stable")
            cuts = np.searchsorted(rows[again][order], np.arange(batch.num_rows + 1))
            known = seeds[again][order]
            for row in np.flatnonzero(np.diff(cuts)):
                out.append((int(keys[row]) % groups, int(ids[row]), int(keys[row]), _short(known[cuts[row]:cuts[row + 1]]), None, None))
            seeds, rows = seeds[first], rows[first].astype(np.uint16)
            cuts = np.searchsorted(seeds, _range_starts(groups))
            owners = np.stack((ids, keys)).astype(np.int64)
            for g in np.flatnonzero(np.diff(cuts)):
                mine = slice(cuts[g], cuts[g + 1])
                used, place = np.unique(rows[mine], return_inverse=True)
                out.append((int(g), None, None, _short(seeds[mine]), place.astype(np.uint16).tobytes(), owners[:, used].tobytes()))
            yield _batch(out, _SEEDS)

    return send


_SEEDS = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("seeds", pa.binary()),
                    ("rows", pa.binary()), ("owners", pa.binary())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("found", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _shared_seeds(table: pa.Table) -> pa.Table:
    """For each document, its seeds that another document has too."""
    out, seeds, ids, keys = [], [], [], []
    for row in table.select(["doc_id", "text_key", "seeds", "rows", "owners"]).to_pylist():
        if row["rows"] is None:
            out.append((row["doc_id"], row["text_key"], row["seeds"]))
            continue
        owners = np.frombuffer(row["owners"], np.int64).reshape(2, -1)
        place = np.frombuffer(row["rows"], np.uint16)
        seeds.append(_long(row["seeds"])), ids.append(owners[0][place]), keys.append(owners[1][place])
    if seeds:
        seeds, ids, keys = map(np.concatenate, (seeds, ids, keys))
        order = np.argsort(seeds)
        same = seeds[order][1:] == seeds[order][:-1]
        shared = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        out += [(i, key, _short(np.frombuffer(found, np.uint64))) for i, key, found in _per_document(ids[shared], keys[shared], seeds[shared])]
    return pa.Table.from_batches([_batch(out, _FOUND)])


def _per_document(ids: np.ndarray, keys: np.ndarray, values: np.ndarray) -> list[tuple]:
    order = np.lexsort((keys, ids))
    ids, keys, values = ids[order], keys[order], values[order]
    cuts = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]), [True]))) if len(ids) else [0]
    return [(int(ids[a]), int(keys[a]), values[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]


def front_coded(strings: np.ndarray) -> tuple[np.ndarray, bytes]:
    """For sorted rows of bytes: the length shared with the row before, and the remaining bytes."""
    differs = strings[1:] != strings[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), strings.shape[1])
    shared = np.concatenate(([0], shared)).astype(np.uint8)[:len(strings)]
    return shared, strings[np.arange(strings.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: np.ndarray, rest: bytes, width: int = CONTEXT) -> list[bytes]:
    out, last, at = [], b"", 0
    for n in shared.tolist():
        last = last[:n] + rest[at:at + width - n]
        at += width - n
        out.append(last)
    return out


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs of equally long strings, given with the lengths each shares with its predecessor.

    Returns the order as (run, place), and the length that each string shares with the one before.
    A contender is known by the length it shares with the last winner: the longer one is smaller,
    and only contenders that share the same length are compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    place = [0] * size
    current: list = [run[0][0] if run[0] else None for run in runs] + [None] * (size - len(runs))
    shared = [0] * size
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        x, y = current[a], current[b]
        if y is None:
            return a, b
        if x is None:
            return b, a
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        i, n = shared[a], len(x)
        while i < n and x[i] == y[i]:
            i += 1
        winner, loser = (a, b) if i == n or x[i] < y[i] else (b, a)
        shared[loser] = i
        return winner, loser

    winners = list(range(size)) * 2
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(*(winners[k] if k < size else k - size for k in (2 * node, 2 * node + 1)))
    best = winners[1] if size > 1 else 0
    order, lengths = [], []
    while current[best] is not None:
        order.append((best, place[best]))
        lengths.append(shared[best])
        place[best] += 1
        strings, known = runs[best]
        if place[best] < len(strings):
            current[best], shared[best] = strings[place[best]], known[place[best]]
        else:
            current[best] = None
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
    return order, lengths


def _inside(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Bit k is set if the string that starts k bytes before the anchor lies within the text."""
    nearest, farthest = np.maximum(at + MATCH - high, 0), np.minimum(at - low, BEFORE)
    return (2 << farthest) - (1 << nearest)


def _surroundings(data: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The 50 bytes from each anchor on, then the 26 before it; what lies outside its text is padding."""
    padded = np.concatenate((np.full(BEFORE, _PAD, np.uint8), data, np.full(MATCH, _PAD, np.uint8)))
    around = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)[at]
    edge = np.flatnonzero((at - BEFORE < low) | (at + MATCH > high))
    place = at[edge, None] + np.arange(-BEFORE, MATCH)
    around[edge] = np.where((place >= low[edge, None]) & (place < high[edge, None]), around[edge], _PAD)
    return np.roll(around, -BEFORE, axis=1)


_RUNS = pa.schema([("bucket", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("found", pa.binary()),
                   ("shared", pa.binary()), ("rest", pa.binary()), ("owners", pa.binary())])


def _send_suffixes(groups: int):
    """Per block: what repeats within it, and a front-coded run of its distinct suffixes for each group."""
    def send(batches):
        packer = zstandard.ZstdCompressor(level=3)
        for batch, data, offsets in blocks(batches, "text", BLOCK_BYTES):
            at, seeds = anchors(data, offsets)
            rows = np.searchsorted(offsets, at, "right") - 1
            wanted = [_long(b"".join(parts)) for parts in batch.column(3).to_pylist()]
            pairs = np.concatenate([mix(w + np.uint64(i)) for i, w in enumerate(wanted)]) if wanted else np.zeros(0, np.uint64)
            shared = np.isin(mix((seeds & np.uint64((1 << 32) - 1)) + rows.astype(np.uint64)), pairs)
            at, seeds, rows = at[shared], seeds[shared], rows[shared]
            if not len(at):
                continue
            low, high = offsets[rows], offsets[rows + 1]
            context = _surroundings(data, at, low, high)
            ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
            columns = np.ascontiguousarray(np.pad(context, ((0, 0), (0, -CONTEXT % 8)))).view(">u8")
            bucket = (seeds >> np.uint64(40)).astype(np.int64) % groups
            order = np.lexsort((ids[rows], *columns.T[::-1], bucket))
            at, rows, context, bucket = at[order], rows[order], context[order], bucket[order]
            new = np.concatenate(([True], (context[1:] != context[:-1]).any(axis=1)))
            first = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
            later = ids[rows] > ids[rows[first]]
            places = np.stack((at - offsets[rows], _inside(at, offsets[rows], offsets[rows + 1])), axis=1).astype(np.int32)
            out = [(key % groups, i, key, found, None, None, None)
                   for i, key, found in _per_document(ids[rows[later]], keys[rows[later]], places[later])]
            # The first document keeps all its places with the same surroundings.
            mine = np.flatnonzero(~later)
            run, group_of = np.flatnonzero(new), np.cumsum(new) - 1
            cuts = np.searchsorted(bucket[run], np.arange(groups + 1))
            owner_cuts = np.searchsorted(group_of[mine], cuts)
            for g in np.flatnonzero(np.diff(cuts)):
                shared_lengths, rest = front_coded(context[run[cuts[g]:cuts[g + 1]]])
                held = mine[owner_cuts[g]:owner_cuts[g + 1]]
                owners = np.stack((group_of[held] - cuts[g], ids[rows[held]], keys[rows[held]], places[held, 0], places[held, 1]))
                planes = owners.astype("<i8").view(np.uint8).reshape(5, -1, 8).transpose(0, 2, 1)
                out.append((int(g), None, None, None, shared_lengths.tobytes(), packer.compress(rest), packer.compress(planes.tobytes())))
            yield _batch(out, _RUNS)

    return send


def _strings_around(contexts) -> np.ndarray:
    """Hashes of the strings that start 0, 1, ... bytes before each anchor, one line for each distance.

    Contexts are hashed some hundred at a time, so that only the result grows with their number.
    """
    found = []
    while part := b"".join(islice(contexts, STRETCH // CONTEXT)):
        strings = np.frombuffer(part, np.uint8).reshape(-1, CONTEXT)
        sums = running_hash(np.roll(strings, BEFORE, axis=1).ravel())
        start = np.arange(len(strings)) * CONTEXT + BEFORE - np.arange(BEFORE + 1)[:, None]
        found.append(range_hashes(sums, start, start + MATCH))
    return np.concatenate(found, axis=1)


def _repeated_suffixes(table: pa.Table) -> pa.Table:
    """Merge the runs of a group and tell each owner which strings around its anchors came earlier."""
    out, runs, owners = [], [], []
    unpacker = zstandard.ZstdDecompressor()
    for row in table.select(_RUNS.names[1:]).to_pylist():
        if row["shared"] is None:
            out.append((row["doc_id"], row["text_key"], row["found"]))
            continue
        shared = np.frombuffer(row["shared"], np.uint8)
        runs.append((decoded(shared, unpacker.decompress(row["rest"])), shared.tolist()))
        planes = np.frombuffer(unpacker.decompress(row["owners"]), np.uint8).reshape(5, 8, -1)
        owners.append(np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0])
    if runs:
        order, lengths = merge_runs(runs)
        rank = [np.zeros(len(run[0]), np.int64) for run in runs]
        for i, (run, place) in enumerate(order):
            rank[run][place] = i
        owner = np.concatenate([np.concatenate((rank[r][o[0]][None], o[1:])) for r, o in enumerate(owners)], axis=1)
        first_id = np.full(len(order), np.iinfo(np.int64).max)
        np.minimum.at(first_id, owner[0], owner[1])
        lengths = np.array(lengths)
        near = np.concatenate((lengths[1:] >= SEED, [False])) | (lengths >= SEED)
        group = np.cumsum(lengths < SEED)
        at = np.flatnonzero(near)
        hit = np.zeros(owner.shape[1], np.int64)    # bit k: the string k bytes before the anchor came earlier
        if len(at):
            hashes = _strings_around(runs[r][0][p] for r, p in (order[i] for i in at))
            for k in range(BEFORE + 1):
                value = mix(hashes[k] + group[at].astype(np.uint64))
                _, same = np.unique(value, return_inverse=True)
                least = np.full(same.max() + 1, np.iinfo(np.int64).max)
                np.minimum.at(least, same, first_id[at])
                earlier = first_id.copy()
                earlier[at] = least[same]
                hit |= (earlier[owner[0]] < owner[1]).astype(np.int64) << k
        else:
            hit[first_id[owner[0]] < owner[1]] = (2 << BEFORE) - 1
        hit &= owner[4]
        kept = hit > 0
        places = np.stack((owner[3], hit), axis=1).astype(np.int32)
        out += _per_document(owner[1][kept], owner[2][kept], places[kept])
    return pa.Table.from_batches([_batch(out, _FOUND)])


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row (doc_id, n_bytes, removed, kept) per document.

    `removed` lists the removed runs as (start, end) in bytes of the UTF-8 text, `kept` is what is
    left, as bytes (a removed run can end within a character).  The session keeps a small limit for
    Arrow batches, since the texts are read when the result is used.
    """
    keep_batches_small(documents.sparkSession, BLOCK_BYTES)
    # An id that is a long already is passed on as it is: a cast to the same type leaves one of the two
    # joins below with a renamed column, and Spark then shuffles the texts for each of them.
    doc_id = F.col("doc_id") if documents.schema["doc_id"].dataType == T.LongType() else F.col("doc_id").cast("long").alias("doc_id")
    texts = documents.select(doc_id, F.coalesce("text", F.lit("")).alias("text"))
    # Tells texts apart that share an id; half a hash is enough and halves what each place sends.
    texts = texts.select("doc_id", F.xxhash64("text").bitwiseAND(0xFFFFFFFF).alias("text_key"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 64 + size // GROUP_BYTES
    known = texts.where("doc_id is not null")
    seeds = (known.mapInArrow(_send_seeds(groups), "bucket long, doc_id long, text_key long, seeds binary, rows binary, owners binary")
             .groupBy("bucket").applyInArrow(_shared_seeds, f"{_KEYS}, found binary")
             .groupBy("doc_id", "text_key").agg(F.collect_list("found").alias("seeds")))
    repeats = (known.join(seeds, ["doc_id", "text_key"])
               .mapInArrow(_send_suffixes(groups), "bucket long, doc_id long, text_key long, found binary, shared binary, rest binary, owners binary")
               .groupBy("bucket").applyInArrow(_repeated_suffixes, f"{_KEYS}, found binary")
               .groupBy("doc_id", "text_key").agg(F.collect_list("found").alias("places")))
    # Both joins take the same rows, so the texts are shuffled once.
    marked = known.join(repeats, ["doc_id", "text_key"], "left")
    unnamed = texts.where("doc_id is null").withColumn("places", F.lit(None).cast("array<binary>"))
    return marked.union(unnamed).mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def _cut(batches):
    for batch, data, offsets in blocks(batches, "text"):
        change = np.zeros(len(data) + 1, np.int64)
        for row, parts in enumerate(batch.column(3).to_pylist()):
            if parts:
                found = np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2)
                which, before = np.nonzero((found[:, 1:] >> np.arange(BEFORE + 1)) & 1)
                start = offsets[row] + found[which, 0] - before
                np.add.at(change, start, 1)
                np.add.at(change, start + MATCH, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed, kept = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone[a:b], [False])).astype(np.int8)))
            removed.append([{"start": int(s), "end": int(e)} for s, e in zip(edges[::2], edges[1::2])])
            kept.append(data[a:b][~gone[a:b]].tobytes() if len(edges) else data[a:b].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"])

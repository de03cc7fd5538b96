"""Encoding texts as ids of a SentencePiece vocabulary, and decoding them to the same text.

Each text gets the segmentation with the highest sum of piece scores (Viterbi).  Bytes that no
piece covers become byte pieces, so decoding restores every text exactly, white space and odd
characters included.  As usual for these vocabularies a text is encoded with one blank before it.

The search streams.  It keeps scores for a window of the longest piece's length only, and as soon
as all paths that can still win pass through one boundary, the ids before it are final.  Boundaries
that no piece spans (in most text, before every blank) are found for a whole block of texts at
once; the stretches between them repeat a lot, so a task searches each distinct one once, those of
a block side by side.  Stretches longer than `LONG_BYTES` go through `stream_ids`.

Null texts have null ids; empty texts have the ids of the one blank.  Ids of control pieces decode
to nothing; null or unknown ids are an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loadsmith.llm.words import HashIndex, blocks, range_hashes, running_hash

LONG_BYTES = 96
BLANK = "▁"
#: Distinct stretches whose ids a task remembers.
REMEMBERED = 1 << 18
#: Text searched at once: the search holds some hundred bytes for each byte that is new.
SEARCH_BYTES = 1 << 18
#: Texts decoded at once.
DECODED_ROWS = 256
#: Models made by merging pairs score a piece by minus its rank (a whole number), which can't be summed.  As words do, pieces
#: occur about in inverse proportion to their rank, so minus the logarithm of (this + rank) takes its place.
RANK_SHIFT = 1000


@dataclass
class Vocabulary:
    """Pieces as bytes with their scores, and all beginnings of pieces by hash."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    usable: np.ndarray

    def __post_init__(self):
        ids = np.flatnonzero(self.usable)
        self.longest = max(len(self.pieces[i]) for i in ids)
        self.by_bytes = {self.pieces[i]: int(i) for i in ids}
        beginnings = sorted({self.pieces[i][:k] for i in ids for k in range(1, len(self.pieces[i]) + 1)})
        hashes = self._hashes(beginnings)
        order = np.argsort(hashes)
        self.prefixes = hashes[order]
        self.prefix_ids = np.array([self.by_bytes.get(p, -1) for p in beginnings])[order]
        self.index = HashIndex(self.prefixes)
        self.byte_score = float(self.scores[ids].min()) - 10.0
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(p) for p in self.pieces])))

        #: Whether a blank can only begin a piece, so that every blank after another character is a boundary.
        self.blanks_begin = not any(b" " in self.pieces[i].lstrip(b" ") for i in ids)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are beginnings of pieces, and for those the id of the whole piece or -1."""
        place = self.index.find(hashes)
        at = np.flatnonzero(place >= 0)
        return at, self.prefix_ids[place[at]]

    def boundaries_at_blanks(self, data: np.ndarray) -> np.ndarray:
        """For each position of `data` and its end, whether a piece boundary is certain there."""
        certain = np.zeros(len(data) + 1, bool)
        if self.blanks_begin:
            certain[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        return certain

    @staticmethod
    def _hashes(pieces: list[bytes]) -> np.ndarray:
        ends = np.cumsum([len(p) for p in pieces])
        return range_hashes(running_hash(np.frombuffer(b"".join(pieces), np.uint8)),
                            np.concatenate(([0], ends[:-1])), ends)

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read the vocabulary of a SentencePiece model file with byte pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces, byte_ids, usable = [], np.full(256, -1), np.zeros(size, bool)
        for i in range(size):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                byte_ids[value] = i
                pieces.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                pieces.append(b"")
            else:
                pieces.append(model.id_to_piece(i).replace(BLANK, " ").encode())
                usable[i] = True
        if (byte_ids < 0).any():
            raise ValueError("the vocabulary has no piece for some bytes, so texts could not be restored")
        scores = np.array([model.get_score(i) for i in range(size)])
        if np.array_equal(scores, np.round(scores)):
            scores = -np.log(RANK_SHIFT + np.clip(-scores, 0, size))
        return cls(pieces, scores, byte_ids, usable)


def stream_ids(data: bytes, vocabulary: Vocabulary) -> Iterator[list[int]]:
    """Yield the ids of `data` in final portions, holding only what may still change.

    Portions end where all paths to the last `longest` positions meet.
    """
    longest, scores, known = vocabulary.longest, vocabulary.scores, vocabulary.by_bytes
    best, back = {0: 0.0}, {}
    base = 0
    for end in range(1, len(data) + 1):
        top, choice = best[end - 1] + vocabulary.byte_score, (end - 1, int(vocabulary.byte_ids[data[end - 1]]))
        for start in range(end - 1, max(end - longest, base) - 1, -1):
            piece = known.get(data[start:end])
            if piece is not None and best[start] + scores[piece] > top:
                top, choice = best[start] + scores[piece], (start, piece)
        best[end], back[end] = top, choice
        best.pop(end - longest - 1, None)
        if end % longest == 0 or end == len(data):
            # Walk back from every position that a later piece may start at, until all have met.
            fronts = {end} if end == len(data) else set(range(max(end - longest + 1, base), end + 1))
            while len(fronts) > 1:
                last = max(fronts)
                fronts.remove(last)
                fronts.add(back[last][0] if last > base else base)
            at = meeting = fronts.pop()
            ids = []
            while at > base:
                at, piece = back.pop(at)
                ids.append(piece)
            if ids:
                yield ids[::-1]
                for old in [k for k in back if k <= meeting]:
                    del back[old]
                base = meeting


def _matches(data: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each piece length, the positions where a piece of that length starts, and its id.

    `ends` gives for every position the end of its stretch, which no piece may cross.
    """
    sums, at = running_hash(data), np.arange(len(data))
    for length in range(1, vocabulary.longest + 1):
        at = at[at + length <= ends[at]]
        hashes = range_hashes(sums, at, at + length)
        begun, ids = vocabulary.find(hashes)
        at = at[begun]
        yield length, at[ids >= 0], ids[ids >= 0]
        if not len(at):
            return


def best_ids(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of every stretch data[bounds[i]:bounds[i + 1]], searched side by side; and their offsets."""
    sizes = np.diff(bounds)
    if not len(sizes):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    owner_start = np.repeat(bounds[:-1], sizes)
    starts, lengths, pieces = [np.arange(len(data))], [np.ones(len(data), np.int64)], [vocabulary.byte_ids[data]]
    gains = [np.full(len(data), vocabulary.byte_score)]
    for length, at, ids in _matches(data, np.repeat(bounds[1:], sizes), vocabulary):
        starts.append(at), lengths.append(np.full(len(at), length)), pieces.append(ids), gains.append(vocabulary.scores[ids])
    start, length, piece, gain = map(np.concatenate, (starts, lengths, pieces, gains))
    kind = np.repeat(np.arange(len(starts)), [len(x) for x in starts])
    step = start + length - owner_start[start]          # distance of the piece's end from its stretch's start
    group = step * (len(starts) + 1) + kind
    if len(group) and group.max() < 1 << 16:
        group = group.astype(np.uint16)                 # sorted much faster
    order = np.argsort(group, kind="stable")
    start, length, piece, gain, group = start[order], length[order], piece[order], gain[order], group[order]
    cuts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True]))) if len(group) else [0]
    # Position p of stretch i is cell p + i, so that each stretch has a cell for its end.
    shift = np.repeat(np.arange(len(sizes)), sizes)
    source = start + shift[start]
    best = np.full(len(data) + len(sizes), -np.inf)
    best[bounds[:-1] + np.arange(len(sizes))] = 0.0
    chosen = np.zeros(len(best), np.int64)
    for a, b in zip(cuts[:-1], cuts[1:]):
        score, cell = best[source[a:b]] + gain[a:b], source[a:b] + length[a:b]
        better = score > best[cell]
        best[cell[better]] = score[better]
        chosen[cell[better]] = np.arange(a, b)[better]
    cell, lane = bounds[1:] + np.arange(len(sizes)), np.arange(len(sizes))
    first = bounds[:-1] + np.arange(len(sizes))
    lanes, ids = [], []
    while len(lane):
        open_ = cell > first[lane]
        cell, lane = cell[open_], lane[open_]
        lanes.append(lane), ids.append(piece[chosen[cell]])
        cell = source[chosen[cell]]
    lanes, ids = np.concatenate(lanes[::-1]), np.concatenate(ids[::-1])
    return ids[np.argsort(lanes, kind="stable")], np.concatenate(([0], np.cumsum(np.bincount(lanes, minlength=len(sizes)))))


def gather(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the elements of the given rows of a ragged array, in order, and the rows' new offsets."""
    sizes = offsets[rows + 1] - offsets[rows]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return np.arange(ends[-1]) + np.repeat(offsets[rows] - ends[:-1], sizes), ends


class Encoder:
    """Encodes block after block of texts, remembering the ids of the stretches it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self):
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text of a block, and the offsets of each text's ids."""
        data = np.insert(data, offsets[:-1], 32)
        offsets = offsets + np.arange(len(offsets))
        certain = self.vocabulary.boundaries_at_blanks(data)
        certain[offsets] = True
        bounds = np.flatnonzero(certain)
        hashes = range_hashes(running_hash(data), bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])) if len(order) else np.zeros(0, bool)
        same = np.empty(len(order), np.int64)
        same[order] = np.cumsum(new) - 1
        first = order[new]
        if len(self.hashes) > REMEMBERED:
            self._forget()
        self._learn(data, bounds, first, hashes[first])
        place = self.places[np.searchsorted(self.hashes, hashes[first])][same]
        picked, ends = gather(self.ends, place)
        return self.ids[picked], ends[np.searchsorted(bounds, offsets)]

    def _learn(self, data: np.ndarray, bounds: np.ndarray, stretches: np.ndarray, hashes: np.ndarray) -> None:
        """Find the ids of those stretches of `data` that are new."""
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            stretches, hashes = stretches[self.hashes[place] != hashes], hashes[self.hashes[place] != hashes]
        long = bounds[stretches + 1] - bounds[stretches] > LONG_BYTES
        picked, ends = gather(bounds, stretches[~long])
        ids, id_ends = best_ids(data[picked], ends, self.vocabulary)
        streamed = [[i for part in stream_ids(data[bounds[k]:bounds[k + 1]].tobytes(), self.vocabulary) for i in part]
                    for k in stretches[long]]
        sizes = np.concatenate((np.diff(id_ends), [len(x) for x in streamed])).astype(np.int64)
        places = len(self.places) + np.arange(len(stretches))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32), *(np.array(x, np.int32) for x in streamed)])
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
        merged = np.concatenate((self.hashes, hashes[~long], hashes[long]))
        order = np.argsort(merged, kind="stable")
        self.hashes, self.places = merged[order], np.concatenate((self.places, places))[order]


def with_piece_ids(documents: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids") -> DataFrame:
    """Add the ids of each text as column `ids` (replacing one of that name)."""
    documents = documents.drop(ids)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        encoder = Encoder(shared.value)
        for batch, data, offsets in blocks(batches, "text", SEARCH_BYTES):
            values, ends = encoder.encode(data, offsets)
            missing = batch.column(batch.schema.get_field_index("text")).is_null()
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()), mask=missing)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, ids])

    return documents.mapInArrow(encode, T.StructType([*documents.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def with_decoded_text(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids in column `ids` stand for as column `text` (replacing one of that name)."""
    encoded = encoded.drop(text)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                lists = part.column(part.schema.get_field_index(ids))
                texts = decode_lists(lists, shared.value)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, text])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())]))


def decode_lists(lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The texts of lists of ids, without the blank that encoding put first."""
    values = lists.flatten().to_numpy()
    ends = np.concatenate(([0], np.cumsum([0 if n is None else n for n in lists.value_lengths().to_pylist()])))
    picked, byte_ends = gather(vocabulary.offsets, values)
    data, bounds = vocabulary.bytes[picked], byte_ends[ends]
    missing = lists.is_null().to_pylist()
    return pa.array([None if gone else data[a:b].tobytes().decode("utf-8", "replace")[1:]
                     for a, b, gone in zip(bounds[:-1], bounds[1:], missing)], pa.string())

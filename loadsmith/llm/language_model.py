"""A language model of word pairs, and the scores of texts under it.

The probability of a word w after a word h is (c(h, w) + PRIOR * p(w)) / (c(h) + PRIOR): how often the
training texts have the pair, smoothed by the plain frequency p(w).  Every pair of every word counts,
and the probabilities of all words, with one unknown word, add up to one.  Words are lower-cased and
split at white space; each text ends with one end token, which also stands before its first word.

The logarithm of a text's probability is a sum of two parts.  One needs the counts of single words.
Tasks get those of the most frequent `HEAD_WORDS`, and the rarer words of the scored texts are joined
with the table of counts.  The other part is log(1 + c(h, w) / (PRIOR * p(w))) for each pair.  Pairs of two
of the `COMMON` most frequent words are counted beforehand, so that no group below is flooded by one
of them.  All others are dealt to groups by their hash, the training texts' pairs along with those to
score, and each group returns its share of every text's sum.

Words are told apart by 64-bit hashes, pairs by 55 bits and their group.  Null and empty texts are the
end token alone.  Without training texts every token is unknown and the score is `base_score`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.config import checkpoint_root
from loadsmith.llm.counts import most_common
from loadsmith.llm.words import HashIndex, Words, blocks, mix

HEAD_WORDS = 1 << 17
COMMON = 512
#: How many occurrences of a word the plain frequencies weigh as much as.
PRIOR = 300.0
SMOOTHING = 0.1
#: Training tokens for which pairs are dealt to one more group.
GROUP_TOKENS = 4 << 20
_END = np.uint64(1)


@dataclass
class Model:
    """Word counts of the head and pairs of common words; the other pairs are those of `texts`."""

    head: np.ndarray            # word hashes, sorted
    head_counts: np.ndarray
    tokens: int                 # in the training texts
    words: int                  # distinct ones among them
    common: np.ndarray          # for each head word, its place among the common ones, or -1
    pair_gains: np.ndarray      # what a pair of common words adds to the natural logarithm
    texts: DataFrame | None     # the training texts

    def base(self) -> float:
        return self.tokens + SMOOTHING * (self.words + 1)

    def gains(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What pairs with these counts add, given the counts of their second words."""
        return np.log1p(pairs * self.base() / (PRIOR * (counts + SMOOTHING)))


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text followed by its end token, and the row of each token."""
    hashes = np.insert(words.hashes, words.first[1:], _END)
    return hashes, np.repeat(np.arange(len(words.first) - 1), words.counts() + 1)


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word (as a hash) occurs in all texts: word, n."""
    def count(batches):
        for _, data, offsets in blocks(batches, "text"):
            found, n = np.unique(tokens_of(Words(data, offsets))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _before(values: np.ndarray, end) -> np.ndarray:
    """For each token, the value of the one before it; texts follow upon the end token of the last."""
    return np.concatenate(([end], values[:-1])).astype(values.dtype)


def _common_pairs(model: Model, index: HashIndex, hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each token, the number of its pair with the word before, or -1 unless both are common."""
    if not len(model.head):
        return np.full(len(hashes), -1)
    second = np.where(place >= 0, model.common[place], -1)
    end = index.find(np.array([_END]))[0]
    first = _before(second, model.common[end] if end >= 0 else -1)
    return np.where((first >= 0) & (second >= 0), first * COMMON + second, -1)


def train(documents: DataFrame, counts: DataFrame, head_words: int = HEAD_WORDS) -> Model:
    """Fit the model to all texts of `documents`; `counts` has their words, see word_counts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    head, head_counts = most_common(counts, "word", min(head_words, HEAD_WORDS))
    order = np.argsort(head.view(np.uint64))
    head, head_counts = head.view(np.uint64)[order], head_counts[order]
    common = np.full(len(head), -1)
    top = np.argsort(-head_counts, kind="stable")[:COMMON]
    common[top] = np.arange(len(top))
    model = Model(head, head_counts, total.tokens, total.words, common, np.zeros(COMMON * COMMON), None)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def count(batches):
        model, found = shared.value, np.zeros(COMMON * COMMON, np.int64)
        index = HashIndex(model.head)
        for _, data, offsets in blocks(batches, "text"):
            hashes, _ = tokens_of(Words(data, offsets))
            pairs = _common_pairs(model, index, hashes, index.find(hashes))
            found += np.bincount(pairs[pairs >= 0], minlength=len(found))
        pairs = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(found[pairs])], ["pair", "n"])

    pairs = documents.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    place = pairs["pair"].to_numpy(np.int64)
    gains = np.zeros(COMMON * COMMON)
    gains[place] = model.gains(pairs["n"].to_numpy(np.int64), head_counts[top][place % COMMON])
    return replace(model, pair_gains=gains, texts=documents.select("text"))


# A pair is sent as 56 bits.  After a head word's place come 38 bits of the pair's hash.  Other words have 35
# bits of their own hash and 20 of the pair's; as they are dealt by word, their group can count them too.
_HEAD, _PLACE, _RARE = np.uint64(1 << 55), np.uint64(38), np.uint64(20)


def _packed(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    keys = np.zeros((len(packed) // 7, 8), np.uint8)
    keys[:, :7] = np.frombuffer(packed, np.uint8).reshape(-1, 7)
    return keys.view("<u8").ravel()


_PAIRS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("texts", pa.binary()),
                    ("rows", pa.binary()), ("learned", pa.binary()), ("sizes", pa.binary()), ("pairs", pa.binary())])
_SHARES = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("rows", pa.binary()), ("gains", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _send_pairs(shared, groups: int):
    """Per block of texts: the keys of the texts, and for each group its pairs, row by row."""
    def send(batches):
        model = shared.value
        index = HashIndex(model.head)
        for batch, data, offsets in blocks(batches, "text"):
            texts, learned = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            block = int(mix(texts.view(np.uint64) + np.arange(len(texts), dtype=np.uint64)).sum().view(np.int64))
            out = [(block % groups, block, texts.tobytes(), None, None, None, None)]
            hashes, rows = tokens_of(Words(data, offsets))
            place = index.find(hashes)
            pair = mix(_before(hashes, _END) * np.uint64(3) + hashes)
            sent = _common_pairs(model, index, hashes, place) < 0
            hashes, rows, place, pair = hashes[sent], rows[sent], place[sent], pair[sent]
            in_head = place >= 0
            keys = np.where(in_head, _HEAD | place.astype(np.uint64) << _PLACE | pair >> np.uint64(26),
                            hashes >> np.uint64(29) << _RARE | pair >> np.uint64(44))
            bucket = (np.where(in_head, pair & np.uint64((1 << 26) - 1), hashes & np.uint64((1 << 29) - 1)) % np.uint64(groups)).astype(np.int64)
            run = bucket * len(texts) + rows
            order = np.argsort(run, kind="stable")
            run, keys = run[order], keys[order]
            first = np.flatnonzero(np.diff(run, prepend=-1))
            sizes, (of, row) = np.diff(np.append(first, len(run))), np.divmod(run[first], len(texts))
            cuts = np.searchsorted(of, np.arange(groups + 1))
            ends = np.append(first, len(run))[cuts]
            for g in np.flatnonzero(np.diff(cuts)):
                mine = slice(cuts[g], cuts[g + 1])
                out.append((int(g), block, None, row[mine].astype("<u2").tobytes(), learned[row[mine]].astype(np.uint8).tobytes(),
                            sizes[mine].astype("<u4").tobytes(), _packed(keys[ends[g]:ends[g + 1]])))
            yield _batch(out, _PAIRS)

    return send


def _score_pairs(shared):
    """Count the pairs of a group in the training texts and sum up what they add to each text."""
    def score(table: pa.Table) -> pa.Table:
        model = shared.value
        records = table.select(_PAIRS.names[1:]).to_pylist()
        out = [(r["block"], r["texts"], None, None) for r in records if r["texts"] is not None]
        records = [r for r in records if r["texts"] is None]
        if records:
            joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in records), kind)
            sizes = joined("sizes", "<u4")
            keys, place = np.unique(_unpacked(b"".join(r["pairs"] for r in records)), return_inverse=True)
            pairs = np.bincount(place, np.repeat(joined("learned", np.uint8), sizes), minlength=len(keys))
            in_head = keys >= _HEAD
            words = np.zeros(len(keys))
            words[in_head] = model.head_counts[((keys[in_head] ^ _HEAD) >> _PLACE).astype(np.int64)]
            _, word = np.unique(keys[~in_head] >> _RARE, return_inverse=True)
            words[~in_head] = np.bincount(word, pairs[~in_head])[word]
            sums = np.add.reduceat(model.gains(pairs, words)[place], np.cumsum(sizes, dtype=np.int64) - sizes).astype("<f4")
            ends = np.cumsum([0] + [len(r["learned"]) for r in records])
            out += [(r["block"], None, r["rows"], sums[a:b].tobytes()) for r, a, b in zip(records, ends[:-1], ends[1:])]
        return pa.Table.from_batches([_batch(out, _SHARES)])

    return score


def _sum_of_shares(table: pa.Table) -> pa.Table:
    """Add up the groups' shares for the texts of a block; blocks of the same texts count as one."""
    records = table.to_pylist()
    same = [r["texts"] for r in records if r["texts"] is not None]
    texts, sums = np.frombuffer(same[0], np.int64), np.zeros(len(same[0]) // 8)
    for r in records:
        if r["texts"] is None:
            sums[np.frombuffer(r["rows"], "<u2")] += np.frombuffer(r["gains"], "<f4")
    return pa.table({"_text": texts, "_gain": sums / len(same)})


def _pair_gains(texts: DataFrame, shared, groups: int) -> DataFrame:
    """What the pairs of each text add to the natural logarithm, but for those of common words."""
    return (texts.mapInArrow(_send_pairs(shared, groups), "bucket long, block long, texts binary, rows binary, learned binary, sizes binary, pairs binary")
            .groupBy("bucket").applyInArrow(_score_pairs(shared), "block long, texts binary, rows binary, gains binary")
            .groupBy("block").applyInArrow(_sum_of_shares, "_text long, _gain double")
            .groupBy("_text").agg(F.max("_gain").alias("_gain")))


def scored(documents: DataFrame, model: Model, counts: DataFrame, learned: Column | None = None) -> DataFrame:
    """Add n_tokens, n_known, base_score and score (log10 probabilities of the whole text).

    `base_score` uses smoothed word frequencies alone.  Columns of these names are replaced.  If all
    training texts are among the documents, `learned` can tell which they are; they are then read once.
    """
    checkpoint_root(documents.sparkSession)
    text_key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text")
    texts = documents.select(text_key, F.coalesce(F.lit(False) if learned is None else learned, F.lit(False)).alias("learned"), "text")
    if learned is None:
        texts = texts.union(model.texts.select(text_key, F.lit(True), "text"))
    documents = documents.drop("n_tokens", "n_known", "base_score", "score").withColumn("_text", text_key)
    others = [c for c in documents.columns if c != "text"]
    shared = documents.sparkSession.sparkContext.broadcast(replace(model, texts=None))
    tail = T.ArrayType(T.StructType([T.StructField("word", T.LongType()), T.StructField("n", T.LongType())]))
    schema = T.StructType([*(documents.schema[c] for c in others), T.StructField("n_tokens", T.LongType()),
                           T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rare", tail)])

    def score(batches):
        model = shared.value
        index = HashIndex(model.head)
        # The last entry is for words outside the head, which are looked up later.
        base = np.append(np.log10((model.head_counts + SMOOTHING) / model.base()), 0.0)
        after = np.append(np.log10(PRIOR / (model.head_counts + PRIOR)), 0.0)
        for batch, data, offsets in blocks(batches, "text"):
            hashes, rows = tokens_of(Words(data, offsets))
            place = index.find(hashes)
            pairs = _common_pairs(model, index, hashes, place)
            logs = base[place] + after[place] + np.where(pairs >= 0, model.pair_gains[pairs], 0.0) / np.log(10)
            total = lambda values: np.bincount(rows, values, minlength=batch.num_rows)
            rare = np.flatnonzero(place < 0)
            order = rare[np.lexsort((hashes[rare], rows[rare]))]
            new = np.flatnonzero(np.concatenate(([True], (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])))[:len(order)])
            found = pa.StructArray.from_arrays([pa.array(hashes[order[new]].view(np.int64)), pa.array(np.diff(np.append(new, len(order))))], ["word", "n"])
            ends = np.searchsorted(rows[order[new]], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in others),
                 pa.array(np.bincount(rows, minlength=batch.num_rows)), pa.array(total(place >= 0).astype(np.int64)),
                 pa.array(total(base[place])), pa.array(total(logs)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)],
                [f.name for f in schema])

    rows = documents.mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    n = F.coalesce("n", F.lit(0))
    found = (rows.select("_row", F.explode("rare").alias("r")).select("_row", "r.word", F.col("r.n").alias("times"))
             .join(counts, "word", "left").groupBy("_row")
             .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("_known"),
                  F.sum(F.col("times") * F.log10((n + SMOOTHING) / model.base())).alias("_base"),
                  F.sum(F.col("times") * F.log10(PRIOR / (n + PRIOR))).alias("_after")))
    # Stored first, so that Spark can split the join below where many documents have the same text.
    gains = _pair_gains(texts, shared, 64 + model.tokens // GROUP_TOKENS).checkpoint()
    part = lambda name: F.coalesce(name, F.lit(0.0))
    return (rows.drop("rare").join(found, "_row", "left").join(gains, "_text", "left")
            .withColumns({"n_known": F.col("n_known") + F.coalesce("_known", F.lit(0)),
                          "base_score": F.col("base_score") + part("_base"),
                          "score": F.col("score") + part("_base") + part("_after") + part("_gain") / float(np.log(10))})
            .drop("_row", "_text", "_known", "_base", "_after", "_gain"))

"""Ranked lexical search: the best documents for each query text, over an index stratified by length.

Documents whose length gives the same normaliser m form a stratum.  Within a stratum a term that
occurs tf times adds the same amount to every document's score, so postings are kept in groups by
term and tf, and that amount is worked out once for the group.

* `build_index` writes the index to the shared folder: each task cuts its documents into strata
  where they lie, so texts are never shuffled.  Every document with a term is in it.
* `search` sends the query terms, in blocks of bounded size, to all parts of the index.  A task
  first bounds the score that a stratum can give each query, visits the strata in the order of
  these bounds, and skips those that cannot reach the query's best k any more.  The result is exact.

Terms are runs of digits, ASCII letters (A-Z lower-cased) and characters beyond ASCII; they are
compared by 64-bit hashes.  Null and empty texts have no terms: such documents are in no result, such
queries get no rows.  Rows without an id are left out.  Each row counts as a document (or query) of
its own, but fully equal query rows count once; several texts under one query id are ranked as one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.config import checkpoint_root, work_dir
from loadsmith.llm.words import ALPHANUMERIC, Words, blocks, small_batches
from loadsmith.operators.merge import union_many

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Postings that a task gathers before it writes them as strata.
SEGMENT_POSTINGS = 1 << 20
#: Query terms that every task receives at once.
BLOCK_TERMS = 100_000
#: Scores held at once while a stratum is searched.
SCORE_CELLS = 1 << 21

STRATUM = "m long, doc_ids array<long>, terms array<long>, tfs array<long>, sizes array<int>, postings array<int>"


@dataclass(frozen=True)
class Index:
    """Strata as written, and the number of documents with at least one term."""

    strata: DataFrame
    documents: int


def build_index(documents: DataFrame) -> Index:
    """Index all documents (doc_id, text)."""
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_terms = F.regexp_count("text", F.lit(TERM)).cast("long")
    known = documents.select(n_terms.alias("n")).where("n > 0").agg(F.count("*"), F.sum("n")).first()
    folder = work_dir(spark, "search_index")
    with small_batches(spark):
        documents.mapInArrow(_strata_of(known[0], known[1] or 1), STRATUM).write.parquet(folder)
    return Index(spark.read.parquet(folder), known[0])


def _strata_of(n_documents: int, n_terms: int):
    def cut(batches):
        parts, waiting = [], 0
        for batch, data, offsets in blocks(batches, "text"):
            words = Words(data, offsets, ALPHANUMERIC)
            counts = words.counts()
            # Python's integers, as the product can be too long for 64 bits.
            norms = np.array([75 + 25 * int(n) * n_documents // n_terms for n in counts], np.int64)
            ids = batch.column(0).to_numpy()
            rows, terms = words.texts(), words.hashes.view(np.int64)
            order = np.lexsort((terms, rows))
            rows, terms = rows[order], terms[order]
            first = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])))[:len(rows)])
            rows, terms, tfs = rows[first], terms[first], np.diff(np.append(first, len(rows)))
            parts.append((norms, ids, rows, terms, tfs))
            waiting += len(terms)
            if waiting >= SEGMENT_POSTINGS:
                yield from _segment(parts)
                parts, waiting = [], 0
        yield from _segment(parts)

    return cut


def _segment(parts: list[tuple[np.ndarray, ...]]):
    """One record batch per stratum of the documents gathered so far."""
    if not parts:
        return
    shift = np.cumsum([0] + [len(p[0]) for p in parts])
    norms, ids = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    rows = np.concatenate([p[2] + s for p, s in zip(parts, shift)])
    terms, tfs = np.concatenate([p[3] for p in parts]), np.concatenate([p[4] for p in parts])
    order = np.lexsort((tfs, terms, norms[rows]))
    rows, terms, tfs = rows[order], terms[order], tfs[order]
    strata, bounds = np.unique(norms[rows], return_index=True)
    place = np.zeros(len(norms), np.int32)
    for m, a, b in zip(strata, bounds, np.append(bounds[1:], len(rows))):
        members = np.unique(rows[a:b])
        place[members] = np.arange(len(members))
        first = np.concatenate(([True], (terms[a + 1:b] != terms[a:b - 1]) | (tfs[a + 1:b] != tfs[a:b - 1])))
        groups = a + np.flatnonzero(first)
        sizes = np.diff(np.append(groups, b))
        yield pa.RecordBatch.from_arrays(
            [pa.array([m]), *(pa.array([x.astype(kind)]) for x, kind in
                              ((ids[members], np.int64), (terms[groups], np.int64), (tfs[groups], np.int64),
                               (sizes, np.int32), (place[rows[a:b]], np.int32)))],
            ["m", "doc_ids", "terms", "tfs", "sizes", "postings"])


def impact(tf: np.ndarray, m: int) -> np.ndarray:
    """What a term that occurs tf times adds to a document's score for each unit of the term's weight."""
    return (1_000_000_000 * tf) // (1000 * tf + 12 * m)


@dataclass(frozen=True)
class Queries:
    """A block of queries: the terms of query i are the slots terms[starts[i]:starts[i + 1]] of `known`."""

    ids: pa.Array
    known: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    weights: np.ndarray


def _query_terms(batches):
    for batch, data, offsets in blocks(batches, "text"):
        words = Words(data, offsets, ALPHANUMERIC)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(words.texts())), pa.array(words.hashes.view(np.int64))],
                                         ["query", "term"])


def _known_groups(stratum: dict[str, np.ndarray], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The posting groups whose term some query has, and the slots of these terms."""
    slots = np.minimum(np.searchsorted(known, stratum["terms"]), len(known) - 1)
    groups = np.flatnonzero(known[slots] == stratum["terms"])
    return groups, slots[groups]


def _rows(batch: pa.RecordBatch):
    """Each row of a batch, lists as numpy arrays."""
    for i in range(batch.num_rows):
        yield {name: column[i].values.to_numpy() if pa.types.is_list(column.type) else column[i].as_py()
               for name, column in zip(batch.schema.names, batch.columns)}


def document_counts(index: Index, known: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted terms occurs."""
    def count(batches):
        found = np.zeros(len(known), np.int64)
        for batch in batches:
            for stratum in _rows(batch):
                groups, slots = _known_groups(stratum, known)
                np.add.at(found, slots, stratum["sizes"][groups])
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["slot", "n"])

    found = index.strata.select("terms", "sizes").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(known), np.int64)
    for row in found.collect():
        counts[row.slot] = row.n
    return counts


class _Best:
    """The k best documents of each query so far."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        #: A lower score cannot be among a query's best k.
        self.least = np.ones(len(queries.ids), np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.k - 1]] = score[rank == self.k - 1]
        self.query, self.score, self.doc = query[rank < self.k], score[rank < self.k], doc[rank < self.k]

    def visit(self, strata: list[dict[str, np.ndarray]]) -> None:
        """Search strata in the order of the scores that they can give."""
        bounded = []
        for stratum in strata:
            groups, slots = _known_groups(stratum, self.queries.known)
            gains = impact(stratum["tfs"][groups], stratum["m"])
            most = np.zeros(len(self.queries.known), np.int64)
            most[slots] = gains                 # groups of a term are in ascending order of tf
            bounds = np.add.reduceat(most[self.queries.terms] * self.queries.weights, self.queries.starts[:-1])
            bounded.append((int(bounds.max()), bounds, stratum, groups, slots, gains))
        for _, bounds, stratum, groups, slots, gains in sorted(bounded, key=lambda b: -b[0]):
            active = np.flatnonzero(bounds >= self.least)
            step = max(1, SCORE_CELLS // len(stratum["doc_ids"]))
            for a in range(0, len(active), step):
                self._score(active[a:a + step], stratum, groups, slots, gains)

    def _score(self, active: np.ndarray, stratum, groups, slots, gains) -> None:
        """Score all documents of a stratum for some of the queries."""
        sizes = stratum["sizes"][groups]
        ends = np.cumsum(stratum["sizes"], dtype=np.int64)[groups]
        picks = _ranges(ends - sizes, sizes)
        docs, gains = stratum["postings"][picks], np.repeat(gains, sizes)
        per_term = np.zeros(len(self.queries.known) + 1, np.int64)
        np.add.at(per_term, slots + 1, sizes)
        start = np.cumsum(per_term)             # postings of slot t: start[t]..start[t + 1]

        lengths = np.diff(self.queries.starts)[active]
        entries = _ranges(self.queries.starts[active], lengths)
        line = np.repeat(np.arange(len(active)), lengths)
        terms = self.queries.terms[entries]
        held = start[terms + 1] - start[terms]
        used = _ranges(start[terms], held)
        n = len(stratum["doc_ids"])
        scores = np.zeros(len(active) * n, np.int64)
        np.add.at(scores, np.repeat(line, held) * n + docs[used], np.repeat(self.queries.weights[entries], held) * gains[used])
        scores = scores.reshape(len(active), n)
        least = self.least[active]
        if n > self.k:
            least = np.maximum(least, np.partition(scores, n - self.k, axis=1)[:, n - self.k])
        line, doc = np.nonzero(scores >= least[:, None])
        if len(line):
            self.add(active[line], scores[line, doc], stratum["doc_ids"][doc])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start..start + length of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def search(index: Index, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents for each row of `queries` (item_id, text): item_id, rank, doc_id, score.

    Equal scores are ranked by ascending doc_id.  Queries are taken in blocks of about BLOCK_TERMS terms.
    """
    spark = queries.sparkSession
    kind = queries.schema["item_id"].dataType
    terms = (queries.where("item_id is not null").select(F.col("item_id").alias("query"), "text").distinct()
             .mapInArrow(_query_terms, T.StructType([T.StructField("query", kind), T.StructField("term", T.LongType())]))
             .groupBy("query", "term").agg(F.count("*").alias("n")))
    schema = T.StructType([T.StructField("item_id", kind), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = lambda scores: (scores.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
                             .select("item_id", "rank", "doc_id", "score"))
    checkpoint_root(spark)
    found = []
    with small_batches(spark):      # all blocks are searched before this returns
        n_blocks = 1 + terms.count() // BLOCK_TERMS
        for block in range(n_blocks):
            wanted = terms.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block).orderBy("query").toArrow()
            if wanted.num_rows:
                found.append(ranked(_search_block(index, wanted, k, schema)).checkpoint())
    return union_many(found) if found else ranked(spark.createDataFrame([], schema))


def _search_block(index: Index, wanted: pa.Table, k: int, schema: T.StructType) -> DataFrame:
    ids = wanted["query"].combine_chunks().dictionary_encode()
    starts = np.flatnonzero(np.diff(ids.indices.to_numpy(), prepend=-1))
    known, terms = np.unique(wanted["term"].to_numpy(), return_inverse=True)
    held = document_counts(index, known)
    weights = np.floor(1000 * np.log((2 * index.documents + 2) / (2 * held + 1))).astype(np.int64)
    queries = Queries(ids.dictionary, known, terms, np.append(starts, len(terms)), weights[terms] * wanted["n"].to_numpy())
    shared = index.strata.sparkSession.sparkContext.broadcast(queries)

    def best(batches):
        found = _Best(shared.value, k)
        for batch in batches:
            found.visit(list(_rows(batch)))
        yield pa.RecordBatch.from_arrays([shared.value.ids.take(pa.array(found.query)), pa.array(found.doc), pa.array(found.score)],
                                         schema.names)

    return index.strata.mapInArrow(best, schema)

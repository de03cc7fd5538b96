"""Ranked search against scores worked out one by one."""

import math
import re
from collections import Counter

import pytest

from loadsmith.llm import search

TERM = re.compile(search.TERM)


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_brute_force(documents, items, k):
    held = [(i, Counter(terms_of(t))) for i, t in documents if i is not None and terms_of(t)]
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 75 + 25 * sum(counts.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms_of(text) if t in counts)
            if score > 0:
                scores.append((-score, doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


ITEMS = [(1, "word3 word40 WORD40 shared"), (2, None), (3, "absent"), (4, "fifty characters a b é日本 x5y5"), (5, "..."), (6, "zeta common")]


@pytest.mark.parametrize("postings", [1, 1 << 20])
def test_search_equals_brute_force(spark, documents, monkeypatch, postings):
    monkeypatch.setattr(search, "SEGMENT_POSTINGS", postings)
    copies = spark.createDataFrame([(1000 + i, f"common {'common ' * (i % 3)} n{i}") for i in range(300)], "doc_id long, text string")
    rows = documents.select("doc_id", "text").union(copies)
    items = spark.createDataFrame(ITEMS + ITEMS[:1], "item_id long, text string")
    found = search.search(search.build_index(rows), items, k=5).collect()
    assert sorted(map(tuple, found)) == ranked_by_brute_force([tuple(r) for r in rows.collect()], ITEMS, 5)


def test_queries_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TERMS", 3)
    monkeypatch.setattr(search, "SCORE_CELLS", 4)
    items = spark.createDataFrame([(f"q{i}", t) for i, t in ITEMS], "item_id string, text string")
    found = search.search(search.build_index(documents), items).collect()
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert sorted(map(tuple, found)) == ranked_by_brute_force(rows, [(f"q{i}", t) for i, t in ITEMS], 20)


def test_search_without_documents_or_queries(spark, documents, no_documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search.search(search.build_index(no_documents), items).isEmpty()
    assert search.search(search.build_index(documents), items.where("false")).isEmpty()


def test_a_search_is_over_when_it_returns(spark, documents):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    found = search.search(search.build_index(documents), spark.createDataFrame(ITEMS, "item_id long, text string"), k=3)
    assert spark.conf.get(setting) == before
    # Read again with the usual large batches, the index would take much more memory.
    assert "MapInArrow" not in found._jdf.queryExecution().optimizedPlan().toString()

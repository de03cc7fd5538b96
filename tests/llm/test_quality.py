"""Document statistics, calibration and held-out accuracy of the quality scores."""

import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from loadsmith.llm import quality, queries
from loadsmith.llm.words import blocks


def statistics_of(texts):
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    return np.concatenate([quality.statistics(data, offsets) for _, data, offsets in blocks(iter([batch]), "text")])


def test_statistics_of_a_text():
    found = dict(zip(quality.STATISTICS, statistics_of([None, "", "One one two!\nOne one two!\n7 é", "x"])[2]))
    assert found["log_bytes"] == np.log1p(30)
    assert found["log_words"] == np.log1p(8)
    assert found["capitals"] == 2 / 30 and found["line_breaks"] == 2 / 30 and found["beyond_ascii"] == 2 / 30
    assert found["word_length"] == (3 + 3 + 4 + 3 + 3 + 4 + 1 + 2) / 8
    assert found["mark_ends"] == 2 / 8 and found["most_common_word"] == 4 / 8
    assert found["distinct_words"] == 4 / 8 and found["distinct_pairs"] == 5 / 7
    assert found["distinct_lines"] == 2 / 3


def test_statistics_do_not_depend_on_the_neighbours(texts):
    together = statistics_of(texts)
    assert np.isfinite(together).all()
    assert np.allclose(together, np.concatenate([statistics_of([t]) for t in texts]))


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 5)), min_size=1, max_size=12))
def test_isotonic_fit_is_the_best_ascending_one(points):
    values, counts = np.array(points, float).T
    # The fit at i is the highest over starts up to i of the lowest mean over ends from i on.
    mean = lambda a, b: np.average(values[a:b], weights=counts[a:b])
    n = len(values)
    expected = [max(min(mean(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]
    assert np.allclose(quality.isotonic(values, counts), expected)


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 for i, r in found.items())
    labels = [(found[r.doc_id], r.quality) for r in spark.read.parquet(f"{folder}/labels.parquet").dropna().collect()]
    right = [r.predicted == label for r, label in labels if r.held_out]
    assert len(right) > 50 and np.mean(right) > 0.93


def test_odd_rows_are_scored(spark, documents, no_documents):
    labels = spark.createDataFrame([(0, 1), (7, 0), (7, 1), (14, None), (None, 1), (35, 1), (84, 0)], "doc_id long, quality int")
    described = quality.described_documents(documents)
    scored = quality.with_quality(described, quality.train(described, labels)).collect()
    assert len(scored) == documents.count() and all(0 <= r.quality_score <= 1 for r in scored)
    unknown = quality.with_quality(described, quality.train(described, labels.where("false"))).collect()
    assert {r.quality_score for r in unknown} == {0.5}
    nothing = quality.described_documents(no_documents)
    assert quality.with_quality(nothing, quality.train(nothing, labels)).isEmpty()

"""Small documents with odd rows, and the folder of the library for Python workers."""

import os

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [REPO, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: null, empty, blank, short, repeated, near copies and a very long one."""
    base = " ".join(f"word{i}" for i in range(80))
    passage = "This sentence of more than fifty characters is shared by several of the texts."
    return [None, "", " \n\t ", "one", "Two words", base, base, base.replace("word40", "other"),
            base.replace("word10", "a").replace("word60", "b"), base.upper(), "é日本 ▁ ß\x00 tail " + passage,
            passage + " " + " ".join(f"x{i % 97}y{i % 89}" for i in range(60_000)), "z" * 3000, passage, "a b " * 200]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """Ids with gaps, a repeated row, a null id, and extra columns whose names operators use."""
    rows = [(i * 7, t, "x", i) for i, t in enumerate(texts)]
    rows += [rows[5], (None, "text without an id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, items int").repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")

"""Which fields the student XML feed really carries, compared with the declared ones.

Columns named by position shift when a field goes missing, so this is to be looked at before a
load.  No schema is assumed: every attribute and element below a record is found by its path.
"""

from __future__ import annotations

from collections import Counter
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.config import checkpoint_root
from loadsmith.sources.warehouse import read_table
from loadsmith.sources.xml_feed import ADDRESS_FIELDS, ENROLMENT_FIELDS, extract_elements

#: Fields of a student record as paths, attributes with a leading @.
DECLARED_FIELDS = ["@id", "name", "department", "email", "address", *(f"address/{f}" for f in ADDRESS_FIELDS),
                   "enrolment", *(f"enrolment/{f}" for f in ENROLMENT_FIELDS), "phone"]
#: Different fields that a task counts before it sends them on.
FIELDS_HELD = 100_000


def fields_of(element: str) -> Counter | None:
    """How often each field occurs in one element; None if the element is not well-formed."""
    found: Counter = Counter()
    path: list[str] = []

    def start(name, attributes):
        if path:
            path.append(f"{path[-1]}{name}/")
            found[path[-1][:-1]] += 1
        else:
            path.append("")
        for attribute in attributes:
            found[f"{path[-1]}@{attribute}"] += 1

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start, lambda name: path.pop()
    try:
        parser.Parse(element, True)
    except expat.ExpatError:
        return None
    return found


def _field_counts(batches):
    """Per batch and field: elements with it and most occurrences in one; the field '' stands for all elements."""
    present, repeats = Counter(), {}

    def flush():
        keys = list(present)
        columns = [[k[0] for k in keys], [k[1] for k in keys], [present[k] for k in keys], [repeats[k] for k in keys]]
        present.clear(), repeats.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                          ["batch_id", "field", "present", "repeats"])

    for batch in batches:
        for batch_id, element in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = fields_of(element)
            if found is None:
                continue
            for field, n in (found | {"": 1}).items():
                present[batch_id, field] += 1
                repeats[batch_id, field] = max(n, repeats.get((batch_id, field), 0))
            if len(present) > FIELDS_HELD:
                yield flush()
    yield flush()


def schema_drift(documents: DataFrame, declared: list[str]) -> DataFrame:
    """Per batch, every declared field and every other one found in the batch's well-formed elements.

    ``documents`` has batch_id and body.  Output: elements (of the batch), present (elements with the
    field, empty ones included), max_repeats (most occurrences in one element) and status:
    'declared', 'missing' (declared but never present) or 'undeclared'.
    """
    checkpoint_root(documents.sparkSession)
    counts = (extract_elements(documents.select("batch_id", "body")).select(F.col("batch_id").cast("bigint"), "element")
              .mapInArrow(_field_counts, "batch_id bigint, field string, present bigint, repeats bigint")
              .groupBy("batch_id", "field").agg(F.sum("present").alias("present"), F.max("repeats").alias("repeats")).checkpoint())
    elements = counts.where("field = ''").select("batch_id", F.col("present").alias("elements"))
    zero = F.lit(0).cast("bigint")
    expected = elements.select("batch_id", F.explode(F.array(*map(F.lit, declared))).alias("field"), zero.alias("present"), zero.alias("repeats"))
    status = (F.when(~F.col("field").isin(declared), "undeclared").when(F.col("present") == 0, "missing").otherwise("declared"))
    return (counts.where("field <> ''").union(expected).groupBy("batch_id", "field")
            .agg(F.sum("present").alias("present"), F.max("repeats").alias("max_repeats"))
            .join(elements, "batch_id").select("batch_id", "field", "elements", "present", "max_repeats", status.alias("status")))


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields found in every feed batch against the declared ones."""
    return schema_drift(read_table(spark, tables_dir, "feed_files"), DECLARED_FIELDS)

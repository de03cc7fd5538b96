"""Loading an XML feed of any record type into a table whose columns a names file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsmith.config import unique_suffix
from loadsmith.operators import tables
from loadsmith.plans.loads import MALFORMED_DDL
from loadsmith.sources.text import read_names
from loadsmith.sources.xml_elements import parse_elements, read_elements, with_element_numbers


def load_xml_table(spark: SparkSession, xml_dir: str, row_tag: str, fields: str, names_path: str,
                   table: str, root: str, quarantine_table: str | None = None) -> DataFrame:
    """Replace the content of ``table`` with the ``row_tag`` elements of the files under ``xml_dir``.

    ``fields`` declares the elements' fields as DDL, attributes with a leading ``_``; the i-th name in
    the file at ``names_path`` becomes the name of the i-th field, whether or not any element has it.
    A names file of another length raises before anything is written.

    The rows are published as a new version under ``root``, so earlier loads stay readable.
    Malformed elements are kept beside it, declared as ``quarantine_table`` when one is named.
    """
    declared = T.StructType.fromDDL(fields)
    names = read_names(spark, names_path)
    if len(names) != len(declared):
        raise ValueError(f"{len(names)} names for {len(declared)} fields")
    columns = [T.StructField(name, field.dataType) for name, field in zip(names, declared)]

    # Parsed once; rows and malformed elements are both read from there.
    staging = f"{root}/parsed_{unique_suffix()}"
    values = F.struct(*(F.col(f"`{f.name}`") for f in declared)).alias("record")
    parsed = parse_elements(read_elements(spark, xml_dir, row_tag), declared).select(
        "file_name", "_block", "_order", values, F.when(~F.col("well_formed"), F.col("element")).alias("raw_text"), "well_formed")
    parsed.write.partitionBy("well_formed").parquet(staging)
    staged = spark.read.schema(parsed.schema).parquet(staging)

    rows = staged.where("well_formed").select(*(F.col("record").getField(f.name).alias(c.name) for f, c in zip(declared, columns)))
    malformed = with_element_numbers(staged.select("file_name", "_block", "_order", "raw_text", "well_formed")).where("not well_formed")
    tables.create_external_table(spark, table, ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns),
                                 f"{root}/empty", if_not_exists=True)
    path = tables.stage_snapshot(rows, root)
    malformed.select("file_name", "element_no", "raw_text").write.parquet(f"{path}_quarantine")
    tables.commit_snapshot(spark, table, root, path)
    if quarantine_table:
        tables.drop_recreate_table(spark, quarantine_table, MALFORMED_DDL, f"{path}_quarantine")
    return tables.read_current(spark, table)

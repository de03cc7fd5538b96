"""From raw documents to training tokens, in five stages.

Each stage takes (spark, documents, folder of the other tables) and returns a DataFrame.  The first
four return the columns of `documents`: they drop toxic texts, keep one document of each group of
near copies, drop texts that repeat the benchmark, and mask secrets.  The last turns texts into
SentencePiece ids.  `run` writes the result of each stage to the shared folder and goes on from
there, so a lost executor never costs more than one stage.  Stages that read texts in Python keep
the session's limit for Arrow batches small, since whole batches are held in memory on both sides.

Null and empty texts pass every filter; rows with a null id are never taken for near copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.config import work_dir
from loadsmith.llm import decontamination, pieces, secrets, similar_documents, toxicity
from loadsmith.llm.queries import piece_model
from loadsmith.llm.words import keep_batches_small


def _packed(documents: DataFrame) -> DataFrame:
    """The text, and all columns but the text as one, so that none can clash with an operator's."""
    return documents.select("text", F.struct(*(c for c in documents.columns if c != "text")).alias("document"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*("text" if c == "text" else F.col("document")[c].alias(c) for c in columns))


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, as learned from the labels.

    Without usable labels every score is 0.5, and all documents stay.
    """
    keep_batches_small(documents.sparkSession)
    model = toxicity.train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity.with_toxicity(_packed(documents), model)
    has_words = F.coalesce("text", F.lit("")).rlike(r"[^\x09-\x0D\x20]")
    return _unpacked(scored.where((F.col("toxicity") <= 0.5) | ~has_words), documents.columns)


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of rows with equal id and text.

    Different texts with one id count as one document: all of them are kept, or none.
    """
    groups = similar_documents.near_duplicate_groups(documents)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(documents.where("doc_id is null")).select(*documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats the benchmark."""
    keep_batches_small(documents.sparkSession)
    marked = decontamination.benchmark_overlap(_packed(documents), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _unpacked(marked.where(~decontamination.is_contaminated()), documents.columns)


def mask_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and the parts of linked credentials."""
    found = secrets.with_secrets(_packed(documents))
    spans = F.array_sort(F.concat("base_secrets", "linked_secrets"))
    masked = _unpacked(found.withColumn("text", secrets.redacted(F.col("text"), spans)), documents.columns)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), "n_chars"))
    return masked


def encode_pieces(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of each text, and whether they decode to the same text."""
    keep_batches_small(documents.sparkSession)
    vocabulary = pieces.Vocabulary.load(piece_model())
    decoded = pieces.with_decoded_text(pieces.with_piece_ids(documents.select("doc_id", "text"), vocabulary), vocabulary)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("benchmark decontamination", drop_contaminated),
          ("secrets", mask_secrets), ("pieces", encode_pieces)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = work_dir(spark, "corpus")
        stage(spark, documents, tables_dir).write.parquet(folder)
        documents = spark.read.parquet(folder)
    return documents

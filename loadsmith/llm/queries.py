"""Jobs over the documents, pages and benchmark tables; each takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.config import checkpoint_root
from loadsmith.llm import (decontamination, fingerprints, language_model, licenses, pieces, quality, repeats, search,
                           secrets, toxicity, url_filter)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out fifth."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(documents, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.with_toxicity(documents, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    found = decontamination.benchmark_overlap(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                              _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", decontamination.n_hit().alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document, parts of one credential linked."""
    found = secrets.with_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda rank: F.size(F.filter("base_secrets", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secrets.spans_as_text(F.col("base_secrets")), 256).alias("base_sha256"),
                        secrets.spans_as_text(F.array_sort(F.concat("base_secrets", "linked_secrets"))).alias("spans"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of the same text half replaced by the next document's."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(fingerprints.with_sketch(documents, "text", "sketch"), "doc_id",
                                  {"text": "next_text", "sketch": "next_sketch"})
    rows = rows.withColumn("edited", fingerprints.edited_text(F.col("text"), F.col("next_text")))
    rows = fingerprints.with_sketch(rows, "edited", "edited_sketch")
    return rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprints.fingerprint(F.col("sketch")).alias("fingerprint"),
                       fingerprints.fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
                       fingerprints.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       fingerprints.likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether decoding them restores the text."""
    vocabulary = pieces.Vocabulary.load(piece_model())
    encoded = pieces.with_piece_ids(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary)
    return pieces.with_decoded_text(encoded, vocabulary).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


#: Parts of the web that are taken or left as a whole; the longest that fits a url decides.
ALLOWED_SITES = ["com/", "www.example.com/en/"]
BLOCKED_SITES = ["example.com/en/", "net/es/", "net/fr/"]
#: Host names with these words are put on the block list.
UNWANTED_WORDS = ["casino", "porn", "spam", "viagra", "xxx"]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by site rules and a block list of hosts."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    found = url_filter.judged(pages, ALLOWED_SITES, BLOCKED_SITES, url_filter.hosts_with_words(pages, UNWANTED_WORDS))
    return found.select("page_id", "host", "path", "rule", "verdict")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the documents outside a held-out tenth."""
    checkpoint_root(spark)
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    training = documents.where(~held_out)
    counts = language_model.word_counts(training).checkpoint()
    model = language_model.train(training, counts)
    return language_model.scored(documents, model, counts, learned=~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has too."""
    found = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, word by word."""
    index = search.build_index(_table(spark, tables_dir, "documents"))
    return search.search(index, _table(spark, tables_dir, "benchmark").select("item_id", "text"), k=20)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside a held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    described = quality.described_documents(_table(spark, tables_dir, "documents"))
    model = quality.train(described, _table(spark, tables_dir, "labels").where(~held_out))
    return quality.with_quality(described, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

"""Customer enrichment: one table of customers built from a profile, two overriding sources and a
segment hierarchy, by source priority.

Rules (every profile row survives; each match multiplies rows; all comparisons are exact text):

* join 1: profile.cust_id = legal_entity.le_id written as decimal text ('007' never matches 7)
* join 2: profile.cust_id = account.naspl
* hq_duns = legal_entity.duns, else profile.hq_duns
* gu_duns = account.gu_duns_number, else the first digits of legal_entity.duns_lineage ('' when
  the lineage has no digits, which still wins), else profile.gu_duns
* segment_code = account.cus_seg, else profile.pre_seg_cd
* join 3: segment_code = hierarchy code, over the distinct (code, label) pairs; a code with two
  labels gives two rows, no match a null label.

Joins 1 and 2 share the profile key, so Spark shuffles the profile once and reuses its
partitioning; the (code, label) pairs are broadcast only after their size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.config import checkpoint_root, fresh_database, unique_suffix
from loadsmith.functions.scalar import cast_to_string, coalesce_priority, extract_first_digits
from loadsmith.operators import joins, tables
from loadsmith.operators.merge import keyed_diff, union_many, upsert_by_key
from loadsmith.sources.warehouse import read_table

ENRICHED_COLUMNS = ("cust_id", "cust_id_type", "hq_duns", "gu_duns", "rev_profile",
                    "segment_code", "marketing_primary_segment")
ENRICHED_DDL = ("cust_id STRING, cust_id_type STRING, hq_duns STRING, gu_duns STRING, "
                "rev_profile STRING, segment_code STRING, marketing_primary_segment STRING")
SEGMENT_CODE = "marketing_primary_segment_code"
SEGMENT_LABEL = "marketing_primary_segment"


def _joined_sources(profile: DataFrame, legal_entity: DataFrame, account: DataFrame) -> DataFrame:
    """Profile ⟕ legal entity ⟕ account, with the sources' columns prefixed ``e_`` and ``a_``.

    Both joins are keyed by the profile's cust_id, so the profile is shuffled once.  Accounts
    can hold many rows for one id; that join splits such a hot id over a grid of tasks."""
    p = profile.select("cust_id", "cust_id_type", "hq_duns", "gu_duns", "rev_profile", "pre_seg_cd")
    e = legal_entity.select(*[F.col(c).alias(f"e_{c}") for c in
                              ("le_id", "duns", "duns_lineage", "entity_country")])
    a = account.select(*[F.col(c).alias(f"a_{c}") for c in
                         ("naspl", "gu_duns_number", "cus_seg", "account_status")])
    j1 = p.join(e, F.col("cust_id") == cast_to_string(F.col("e_le_id")), "left")
    return joins.skew_safe_left_join(j1, a, "cust_id", "a_naspl")


def _candidates(joined: DataFrame) -> DataFrame:
    """The priority winners, plus which source supplied each."""
    lineage_digits = extract_first_digits(F.col("e_duns_lineage"))
    hq = coalesce_priority(F.col("e_duns"), F.col("hq_duns"))
    gu = coalesce_priority(F.col("a_gu_duns_number"), lineage_digits, F.col("gu_duns"))
    seg = coalesce_priority(F.col("a_cus_seg"), F.col("pre_seg_cd"))
    return joined.select(
        "cust_id", "cust_id_type", hq.alias("hq_duns"), gu.alias("gu_duns"), "rev_profile",
        seg.alias("segment_code"),
        F.when(F.col("e_duns").isNotNull(), "legal_entity")
         .when(F.col("hq_duns").isNotNull(), "profile").otherwise("none").alias("_src_hq"),
        F.when(F.col("a_gu_duns_number").isNotNull(), "account")
         .when(lineage_digits.isNotNull(), "legal_entity")
         .when(F.col("gu_duns").isNotNull(), "profile").otherwise("none").alias("_src_gu"),
        F.when(F.col("a_cus_seg").isNotNull(), "account")
         .when(F.col("pre_seg_cd").isNotNull(), "profile").otherwise("none").alias("_src_seg"),
        F.col("e_entity_country").alias("_entity_country"),
        F.col("a_account_status").alias("_account_status"),
        F.col("hq_duns").alias("_profile_hq_duns"),
        F.col("gu_duns").alias("_profile_gu_duns"),
        F.col("pre_seg_cd").alias("_profile_segment_code"),
    )


def enrich_customers(profile: DataFrame, legal_entity: DataFrame, account: DataFrame,
                     hierarchy: DataFrame, keep_sources: bool = False) -> DataFrame:
    """The enriched customer rows (``ENRICHED_COLUMNS``); with ``keep_sources`` also the
    underscore-prefixed source columns used by the coverage audit and the segment model."""
    cands = _candidates(_joined_sources(profile, legal_entity, account))
    out = joins.left_join_distinct_lookup(cands, "segment_code", hierarchy, SEGMENT_CODE,
                                          SEGMENT_LABEL)
    if keep_sources:
        return out
    return out.select(*ENRICHED_COLUMNS)


def source_coverage(enriched_with_sources: DataFrame) -> DataFrame:
    """Rows supplied per (field, source): the audit of the priority rules."""
    return (enriched_with_sources
            .selectExpr("stack(3, 'hq_duns', _src_hq, 'gu_duns', _src_gu, "
                        "'segment_code', _src_seg) AS (field, source)")
            .groupBy("field", "source").agg(F.count(F.lit(1)).alias("rows")))


def priority_conflicts(enriched_with_sources: DataFrame) -> DataFrame:
    """Per (field, winning source): enriched rows where a source other than the profile won
    although the profile had a different value of its own, and the customers concerned."""
    fields = ("hq_duns", "gu_duns", "segment_code")
    sources = {"hq_duns": "_src_hq", "gu_duns": "_src_gu", "segment_code": "_src_seg"}
    stacked = enriched_with_sources.selectExpr(
        "cust_id",
        f"stack({len(fields)}, " + ", ".join(
            f"'{f}', {sources[f]}, {f}, _profile_{f}" for f in fields) + ") AS (field, source, value, profile_value)")
    conflict = ((F.col("source") != "profile") & F.col("profile_value").isNotNull()
                & F.col("value").isNotNull() & (F.col("value") != F.col("profile_value")))
    return (stacked.where(conflict).groupBy("field", "source")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("cust_id").alias("customers")))


def segment_label_conflicts(hierarchy: DataFrame) -> DataFrame:
    """Codes with two or more distinct labels (a null label counts as one)."""
    label = F.col(SEGMENT_LABEL)
    return (hierarchy.where(F.col(SEGMENT_CODE).isNotNull())
            .groupBy(F.col(SEGMENT_CODE).alias("code"))
            .agg((F.countDistinct(label) + F.max(label.isNull().cast("int"))).cast("bigint")
                 .alias("n_labels"),
                 F.array_sort(F.collect_set(label)).alias("labels"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("n_labels") >= 2))


def refresh_enriched(current: DataFrame, changed_profiles: DataFrame, legal_entity: DataFrame,
                     account: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Enrich changed profiles and let their rows replace all rows of the same cust_id."""
    fresh = enrich_customers(changed_profiles, legal_entity, account, hierarchy)
    return upsert_by_key(current.select(*ENRICHED_COLUMNS), fresh, "cust_id")


def _norm(c: str) -> F.Column:
    return F.upper(F.trim(F.col(c)))


# Feature sets from most to least specific for the segment model.
SEGMENT_FEATURE_LEVELS = (
    ("_entity_country", "cust_id_type", "_rev"),
    ("cust_id_type", "_rev"),
    ("_rev",),
    (),
)


def fit_segment_model(labeled: DataFrame) -> DataFrame:
    """Most frequent segment code per feature combination, at every back-off level.

    ``labeled`` has the feature columns and ``segment_code``.  Output: level, the feature values
    (null where the level does not use them), code, support (labeled customers in the group).
    Ties go to the smallest code.  All grouped aggregations, so it scales with the customers.
    """
    all_feats = SEGMENT_FEATURE_LEVELS[0]
    models = []
    for level, feats in enumerate(SEGMENT_FEATURE_LEVELS):
        counts = labeled.groupBy(*feats, "segment_code").agg(F.count(F.lit(1)).alias("_n"))
        best = counts.groupBy(*feats).agg(
            F.min(F.struct((-F.col("_n")).alias("n"), F.col("segment_code").alias("c"))).alias("_b"),
            F.sum("_n").alias("support"))
        models.append(best.select(
            F.lit(level).alias("level"),
            *[(F.col(f) if f in feats else F.lit(None).cast("string")).alias(f) for f in all_feats],
            F.col("_b.c").alias("code"), F.col("support")))
    return union_many(models)


def predict_segments(unlabeled: DataFrame, model: DataFrame, start_level: int = 0) -> DataFrame:
    """Attach the most specific model row, from ``start_level`` on, whose features match (null
    features match null).

    Each level's model is one row per feature combination seen in training, broadcast after a
    size check; the last level (no features) is a single code, read as a constant.
    """
    preds = unlabeled
    feature_levels = [f for f in SEGMENT_FEATURE_LEVELS if f]
    used = [i for i in range(len(feature_levels)) if i >= start_level]
    for level in used:
        feats = feature_levels[level]
        m = model.where(F.col("level") == level).select(
            *[F.col(f).alias(f"_m{f}") for f in feats],
            F.col("code").alias(f"_code{level}"), F.col("support").alias(f"_sup{level}"))
        cond = [F.col(f).eqNullSafe(F.col(f"_m{f}")) for f in feats]
        preds = preds.join(joins.bounded_broadcast(m), cond, "left").drop(*[f"_m{f}" for f in feats])
    fallback = model.where(F.col("level") == len(feature_levels)).select("code", "support").first()
    fb_code = F.lit(fallback["code"] if fallback else None).cast("string")
    fb_support = F.lit(fallback["support"] if fallback else None).cast("bigint")
    code = F.coalesce(*[F.col(f"_code{i}") for i in used], fb_code)
    support = F.coalesce(*[F.when(F.col(f"_code{i}").isNotNull(), F.col(f"_sup{i}")) for i in used],
                         F.when(fb_code.isNotNull(), fb_support))
    level = F.coalesce(*[F.when(F.col(f"_code{i}").isNotNull(), F.lit(i)) for i in used],
                       F.when(fb_code.isNotNull(), F.lit(len(feature_levels))))
    return preds.select(*unlabeled.columns, code.alias("predicted_segment_code"),
                        support.alias("support"), level.alias("backoff_level"))


def choose_start_level(labeled: DataFrame, folds: int = 5) -> int:
    """The most specific level to start backing off from, picked by accuracy on a held-out fold
    of the labeled customers (ties go to the coarser level).  Without signal in the features
    this is the last level: the most frequent code overall."""
    fold = F.abs(F.hash("cust_id", F.lit("segment-model"))) % folds
    marked = labeled.withColumn("_fold", fold)
    train, valid = marked.where(F.col("_fold") != 0), marked.where(F.col("_fold") == 0)
    model = fit_segment_model(train).checkpoint()
    feats = list(SEGMENT_FEATURE_LEVELS[0])
    valid = valid.select("cust_id", *feats, F.col("segment_code").alias("_truth"))
    hit = (F.col("predicted_segment_code") == F.col("_truth")).cast("double")
    scores = union_many([
        predict_segments(valid, model, level).agg(F.avg(hit).alias("accuracy"))
        .select(F.lit(level).alias("level"), "accuracy")
        for level in range(len(SEGMENT_FEATURE_LEVELS))]).collect()
    best = max(scores, key=lambda r: ((r["accuracy"] or 0.0), r["level"]))
    return best["level"]


def with_segment_features(enriched_with_sources: DataFrame) -> DataFrame:
    return enriched_with_sources.withColumn("_rev", _norm("rev_profile"))


# ---- jobs over the warehouse tables -----------------------------------------------------------

def _sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, tables_dir, n) for n in
                 ("business_profile", "legal_entities", "accounts", "segment_hierarchy"))


def enriched_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched customer rows, without saving them."""
    return enrich_customers(*_sources(spark, tables_dir))


def enrich_and_save(spark: SparkSession, tables_dir: str, table_name: str | None = None) -> DataFrame:
    """Build the enriched customer table and save it as a managed table under ``table_name``
    (by default ``customer_enriched`` in a new database); an existing table is an error."""
    if table_name is None:
        table_name = f"{fresh_database(spark, 'enrich')}.customer_enriched"
    return tables.save_as_table(enrich_customers(*_sources(spark, tables_dir)), table_name)


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_coverage(enrich_customers(*_sources(spark, tables_dir), keep_sources=True))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_label_conflicts(read_table(spark, tables_dir, "segment_hierarchy"))


# Profiles changed at or after this moment are refreshed by the incremental enrichment job.
REFRESH_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def enrich_then_refresh(spark: SparkSession, tables_dir: str,
                        cutoff: dt.datetime = REFRESH_CUTOFF) -> DataFrame:
    """Save the enrichment of profiles last changed before ``cutoff`` (or never dated), then
    refresh it with the profiles changed since: their rows replace every row of the same
    cust_id and new ids are added.  The refreshed table is published as a new snapshot."""
    table, _ = _enrich_then_refresh(spark, tables_dir, cutoff)
    return tables.read_current(spark, table)


def _enrich_then_refresh(spark: SparkSession, tables_dir: str,
                         cutoff: dt.datetime) -> tuple[str, str]:
    """Publish the first enrichment as version 1 and the refresh as version 2; returns
    (table, root)."""
    profile, le, acc, hier = _sources(spark, tables_dir)
    changed = F.col("updated_at") >= F.lit(cutoff)
    root = f"{checkpoint_root(spark)}/customer_enriched/{unique_suffix()}"
    db = fresh_database(spark, "enrich")
    table = f"{db}.customer_enriched"
    first = enrich_customers(profile.where(~changed | F.col("updated_at").isNull()), le, acc, hier)
    tables.create_external_table(spark, table, ENRICHED_DDL, f"{root}/initial")
    tables.publish_snapshot(spark, first, table, root)
    refreshed = refresh_enriched(tables.read_current(spark, table), profile.where(changed), le, acc, hier)
    tables.publish_snapshot(spark, refreshed, table, root)
    return table, root


def refresh_diff(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = REFRESH_CUTOFF) -> DataFrame:
    """What the enrichment refresh changed, customer by customer: the published version before
    the refresh against the one after, each customer's rows compared as a bag."""
    _, root = _enrich_then_refresh(spark, tables_dir, cutoff)
    values = [c for c in ENRICHED_COLUMNS if c != "cust_id"]
    return keyed_diff(tables.read_version(spark, root, 1), tables.read_version(spark, root, 2),
                      "cust_id", values)


def segment_code_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a segment code for enriched customers that end with none.

    The model is the most frequent code among customers with a known code that share the entity
    country, id type and revenue profile, backing off to fewer features when a combination was
    never seen.  How specific to start is chosen by accuracy on a held-out fold.  Output: cust_id, cust_id_type, rev_profile, predicted_segment_code, support
    (labeled customers behind the prediction) and backoff_level (0 = most specific).
    """
    checkpoint_root(spark)
    # Written once to the checkpoint folder: the model selection and the fit read it several times.
    enriched = with_segment_features(enrich_customers(*_sources(spark, tables_dir), keep_sources=True)).select(
        "cust_id", "cust_id_type", "rev_profile", "segment_code", *SEGMENT_FEATURE_LEVELS[0]).checkpoint()
    labeled = enriched.where(F.col("segment_code").isNotNull())
    unlabeled = enriched.where(F.col("segment_code").isNull()).drop("segment_code")
    model = fit_segment_model(labeled).checkpoint()
    return predict_segments(unlabeled, model, choose_start_level(labeled)).select(
        "cust_id", "cust_id_type", "rev_profile", "predicted_segment_code", "support",
        "backoff_level")


def profile_rows_with_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    profile, le, _, _ = _sources(spark, tables_dir)
    return joins.left_join_cast_key(profile, le, "cust_id", "le_id").select(
        "cust_id", "le_id", "duns", "duns_lineage", "entity_country")


def profile_rows_with_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    profile, _, acc, _ = _sources(spark, tables_dir)
    return joins.left_join(profile, acc, "cust_id", "naspl").select(
        "cust_id", "naspl", "gu_duns_number", "cus_seg")


def profile_rows_with_segment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    profile, _, _, hier = _sources(spark, tables_dir)
    return joins.left_join_distinct_lookup(
        profile.select("cust_id", "pre_seg_cd"), "pre_seg_cd", hier, SEGMENT_CODE, SEGMENT_LABEL)


def entity_id_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    le = read_table(spark, tables_dir, "legal_entities")
    return le.select("le_id", cast_to_string("le_id").alias("le_id_text"))


def entity_lineage_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    le = read_table(spark, tables_dir, "legal_entities")
    return le.select("le_id", "duns_lineage", extract_first_digits("duns_lineage").alias("lineage_digits"))


def profile_priority_duns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """hq_duns and gu_duns of each profile by priority: the legal entity's value, else the
    profile's own."""
    profile, le, _, _ = _sources(spark, tables_dir)
    j = joins.left_join_cast_key(profile.alias("p"), le.alias("e"), "cust_id", "le_id")
    return j.select(
        F.col("p.cust_id").alias("cust_id"),
        coalesce_priority(F.col("e.duns"), F.col("p.hq_duns")).alias("hq_duns"),
        coalesce_priority(extract_first_digits(F.col("e.duns_lineage")), F.col("p.gu_duns")).alias("gu_duns"))


def profile_derived_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copied and computed profile columns added in one projection."""
    profile = read_table(spark, tables_dir, "business_profile")
    return profile.withColumns({
        "bp_hqduns": F.col("hq_duns"),
        "bp_guduns": F.col("gu_duns"),
        "cle_segment": F.col("pre_seg_cd"),
        "cust_id_digits": extract_first_digits("cust_id"),
    }).select("cust_id", "bp_hqduns", "bp_guduns", "cle_segment", "cust_id_digits")


def distinct_segment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    hier = read_table(spark, tables_dir, "segment_hierarchy")
    return joins.distinct_lookup(hier, SEGMENT_CODE, SEGMENT_LABEL)


def enrichment_priority_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the enrichment's priority rules override a different profile value, per field and
    winning source, to review the rules."""
    return priority_conflicts(enrich_customers(*_sources(spark, tables_dir), keep_sources=True))

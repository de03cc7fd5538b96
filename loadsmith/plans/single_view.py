"""One row per customer, and the customers whose keys only nearly match.

The enrichment keeps every combination of a customer's profiles, accounts and labels.  Here each source
is first reduced to one row per key, by aggregations that combine before they shuffle, so no join
multiplies rows however many accounts a customer has.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.config import fresh_database
from loadsmith.functions.scalar import cast_to_string, coalesce_priority, extract_first_digits
from loadsmith.operators import tables
from loadsmith.operators.joins import bounded_broadcast
from loadsmith.operators.merge import union_many
from loadsmith.plans import enrich, enrich_sql
from loadsmith.sources.warehouse import ENRICHMENT_TABLES, read_table

PROFILE_FIELDS = ("cust_id_type", "hq_duns", "gu_duns", "rev_profile", "pre_seg_cd")


def newest_profiles(profile: DataFrame) -> DataFrame:
    """Each customer's newest profile; of equally new ones the smallest by its fields, nulls first."""
    per_time = profile.groupBy("cust_id", "updated_at").agg(F.min(F.struct(*PROFILE_FIELDS)).alias("profile"))
    return (per_time.groupBy("cust_id").agg(F.max(F.struct("updated_at", "profile")).alias("newest"))
            .select("cust_id", "newest.profile.*"))


def newest_account_values(account: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Per customer and field, the value of the newest account that has one; ties go to the smallest value."""
    per_time = account.where("naspl is not null").groupBy("naspl", "opened_at").agg(*(F.min(f).alias(f) for f in fields))
    return per_time.groupBy("naspl").agg(*(
        F.max(F.when(F.col(f).isNotNull(), F.struct("opened_at", f)))[f].alias(f) for f in fields))


def usual_labels(hierarchy: DataFrame) -> DataFrame:
    """Each segment code's most frequent label, of equally frequent ones the smallest."""
    code, label = enrich.SEGMENT_CODE, enrich.SEGMENT_LABEL
    counts = hierarchy.where(F.col(code).isNotNull() & F.col(label).isNotNull()).groupBy(code, label).agg(F.count("*").alias("n"))
    return (counts.groupBy(code, "n").agg(F.min(label).alias(label))
            .groupBy(F.col(code).alias("segment_code")).agg(F.max_by(label, "n").alias(label)))


def single_view(profile: DataFrame, legal_entity: DataFrame, account: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """One enriched row per distinct cust_id of `profile`, a null one included."""
    entity = (legal_entity.where("le_id is not null").groupBy(cast_to_string("le_id").alias("entity_id"))
              .agg(F.min(F.struct("duns", "duns_lineage")).alias("entity")))
    accounts = newest_account_values(account, ("gu_duns_number", "cus_seg"))
    joined = (newest_profiles(profile).join(entity, F.col("cust_id") == F.col("entity_id"), "left")
              .join(accounts, F.col("cust_id") == F.col("naspl"), "left"))
    fields = joined.select(
        "cust_id", "cust_id_type", coalesce_priority("entity.duns", "hq_duns").alias("hq_duns"),
        coalesce_priority("gu_duns_number", extract_first_digits("entity.duns_lineage"), "gu_duns").alias("gu_duns"),
        "rev_profile", coalesce_priority("cus_seg", "pre_seg_cd").alias("segment_code"))
    return fields.join(bounded_broadcast(usual_labels(hierarchy)), "segment_code", "left").select(*enrich.ENRICHED_COLUMNS)


def save_single_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the customer table with one row per customer and save it in a new database."""
    sources = (read_table(spark, tables_dir, name) for name in ENRICHMENT_TABLES)
    return tables.save_as_table(single_view(*sources), f"{fresh_database(spark, 'customers')}.customer_single_view")


def plain_key(value: Column) -> Column:
    """A key without surrounding blanks, case (A-Z) and leading zeros."""
    return F.ltrim(F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase), F.lit("0"))


def near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of enriched customers that match no key of a lookup, with the keys they nearly match.

    Values are counted before they are compared, so a frequent one is looked up once.
    """
    _, legal_entity, account, hierarchy = (read_table(spark, tables_dir, name) for name in ENRICHMENT_TABLES)
    keys = union_many([
        rows.select(F.lit(lookup).alias("lookup"), key.alias("near_miss")) for lookup, rows, key in (
            ("legal_entity", legal_entity, cast_to_string("le_id")), ("account", account, F.col("naspl")),
            ("segment", hierarchy, F.col(enrich.SEGMENT_CODE)))]).dropna().distinct()
    asked = (enrich.enriched_customers(spark, tables_dir)
             .selectExpr("stack(2, array('legal_entity', 'account'), cust_id, array('segment'), segment_code) AS (lookups, value)")
             .where("value is not null").groupBy("lookups", "value").agg(F.count("*").alias("rows"))
             .select(F.explode("lookups").alias("lookup"), "value", "rows"))
    missing = asked.join(keys.withColumnRenamed("near_miss", "value"), ["lookup", "value"], "left_anti")
    return (missing.withColumn("plain", plain_key(F.col("value"))).where("plain <> ''")
            .join(keys.withColumn("plain", plain_key(F.col("near_miss"))), ["lookup", "plain"])
            .select("lookup", "value", "near_miss", "rows"))


SINGLE_VIEW = """
WITH p AS (
    SELECT * FROM business_profile QUALIFY row_number() OVER (
        PARTITION BY cust_id ORDER BY updated_at DESC NULLS LAST, cust_id_type NULLS FIRST, hq_duns NULLS FIRST,
        gu_duns NULLS FIRST, rev_profile NULLS FIRST, pre_seg_cd NULLS FIRST) = 1
),
e AS (
    SELECT * FROM legal_entities QUALIFY row_number() OVER (
        PARTITION BY le_id ORDER BY duns NULLS FIRST, duns_lineage NULLS FIRST) = 1
),
gu AS (
    SELECT naspl, gu_duns_number FROM accounts WHERE gu_duns_number IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY naspl ORDER BY opened_at DESC NULLS LAST, gu_duns_number) = 1
),
seg AS (
    SELECT naspl, cus_seg FROM accounts WHERE cus_seg IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY naspl ORDER BY opened_at DESC NULLS LAST, cus_seg) = 1
),
label AS (
    SELECT marketing_primary_segment_code AS code, marketing_primary_segment AS label
    FROM segment_hierarchy WHERE marketing_primary_segment IS NOT NULL
    GROUP BY marketing_primary_segment_code, marketing_primary_segment
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, label) = 1
)
SELECT p.cust_id, p.cust_id_type, coalesce(e.duns, p.hq_duns) AS hq_duns,
       coalesce(gu.gu_duns_number, regexp_extract(e.duns_lineage, '([0-9]+)', 1), p.gu_duns) AS gu_duns,
       p.rev_profile, coalesce(seg.cus_seg, p.pre_seg_cd) AS segment_code, label.label AS marketing_primary_segment
FROM p LEFT JOIN e ON p.cust_id = CAST(e.le_id AS VARCHAR)
LEFT JOIN gu ON p.cust_id = gu.naspl LEFT JOIN seg ON p.cust_id = seg.naspl
LEFT JOIN label ON coalesce(seg.cus_seg, p.pre_seg_cd) = label.code
"""

NEAR_MISSES = "WITH customers AS (" + enrich_sql.ENRICHED_CUSTOMERS + """),
keys AS (
    SELECT 'legal_entity' AS lookup, CAST(le_id AS VARCHAR) AS k FROM legal_entities
    UNION SELECT 'account', naspl FROM accounts
    UNION SELECT 'segment', marketing_primary_segment_code FROM segment_hierarchy
),
asked AS (
    SELECT 'legal_entity' AS lookup, cust_id AS v FROM customers
    UNION ALL SELECT 'account', cust_id FROM customers
    UNION ALL SELECT 'segment', segment_code FROM customers
),
plain AS (
    SELECT lookup, k, ltrim(translate(trim(k, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '0') AS p FROM keys
)
SELECT a.lookup, a.v AS value, p.k AS near_miss, a.n AS "rows"
FROM (SELECT lookup, v, count(*) AS n,
             ltrim(translate(trim(v, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '0') AS q
      FROM asked WHERE v IS NOT NULL GROUP BY lookup, v) a
JOIN plain p ON p.lookup = a.lookup AND p.p = a.q AND a.q <> ''
WHERE NOT EXISTS (SELECT 1 FROM keys x WHERE x.lookup = a.lookup AND x.k = a.v)
"""

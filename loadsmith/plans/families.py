"""Corporate families: customers that share a headquarters or global-ultimate number, directly or
through other customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsmith.operators.graph import connected_components, links_through
from loadsmith.plans.enrich import enriched_customers


def corporate_families(customers: DataFrame) -> DataFrame:
    """One row per distinct cust_id: ``family_id`` (the smallest cust_id of its family) and
    ``customers`` (the family's size).

    ``customers`` has cust_id, hq_duns and gu_duns, any number of rows per customer.  Both kinds
    of number count alike; null and blank ones connect nothing.  A customer without links is a
    family of its own.
    """
    numbers = (customers.select("cust_id", F.explode(F.array("hq_duns", "gu_duns")).alias("number"))
               .where(F.col("number").rlike(r"\S")))
    found = connected_components(links_through(numbers, "cust_id", "number"))
    families = (customers.select("cust_id").distinct()
                .join(found.withColumnRenamed("id", "cust_id"), "cust_id", "left")
                .select("cust_id", F.coalesce("component", "cust_id").alias("family_id")))
    sizes = families.groupBy("family_id").agg(F.count("*").alias("customers"))
    return families.join(sizes, "family_id").select("cust_id", "family_id", "customers")


def customer_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corporate family of every enriched customer."""
    return corporate_families(enriched_customers(spark, tables_dir).select("cust_id", "hq_duns", "gu_duns").distinct())

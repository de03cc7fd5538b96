"""Joins used by the loads and the enrichment.

All joins use one plain equality, so null keys never match and duplicate keys multiply rows.
A side is broadcast only after its size has been checked (``bounded_broadcast``); a dimension
that outgrows the limit falls back to a shuffle join, which adaptive execution can still turn
into a broadcast or split when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsmith.config import checkpoint_root
from loadsmith.functions.scalar import cast_to_string

# Largest lookup side broadcast to every task: rows, and bytes as serialised JSON text.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def proven_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                 max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows taking at most ``max_bytes`` (measured as
    JSON text).  One aggregation: each task sends a single row with its count and bytes."""
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))),
                      F.lit(0))
    rows, nbytes = df.agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and nbytes <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else ``df`` unchanged (the join then
    shuffles, and adaptive execution may still broadcast it from runtime sizes)."""
    return F.broadcast(df) if proven_small(df, max_rows, max_bytes) else df


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                columns: list, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner join of a fact to a small dimension on one key (broadcast when the dimension is
    proven small).  Unmatched and null-key facts drop out; a key with two dimension rows gives
    two rows.  ``columns`` are expressions over the aliases ``f`` (fact) and ``d`` (dimension).
    """
    f = fact.alias("f")
    d = bounded_broadcast(dim, max_rows).alias("d")
    return f.join(d, F.col(f"f.{fact_key}") == F.col(f"d.{dim_key}"), "inner").select(*columns)


def left_anti_join(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Target rows whose key equals no delta key.  Null target keys are kept; null delta keys
    remove nothing.

    Null-key target rows bypass the join (they can never match), so however many there are they
    do not pile up in the one shuffle partition that null keys hash to; the delta's keys are
    deduplicated map-side before they are shuffled.
    """
    keys = delta.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    t = F.col(f"_t.{key}")
    kept = (target.alias("_t").where(t.isNotNull()).join(keys, t == F.col("_k"), "left_anti")
            .select(*[F.col(f"_t.`{c}`") for c in target.columns]))
    return kept.unionByName(target.where(F.col(key).isNull()))


def left_join_cast_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join with the right key compared as text, so '007' does not match 7 and a
    non-numeric left key simply does not match."""
    return left.join(right, left[left_key] == cast_to_string(right[right_key]), "left")


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer join on one key; several right rows per key multiply the left row.  When the
    two sides share no column name, a right-side key holding many rows is split over several
    tasks (``skew_safe_left_join``)."""
    if not set(left.columns) & set(right.columns):
        return skew_safe_left_join(left, right, left_key, right_key)
    return left.join(right, left[left_key] == right[right_key], "left")


# A join key with at least this many rows on the right side is split over several tasks.
HOT_KEY_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys with at least ``min_rows`` rows, as ``_hot_key`` and ``_hot_rows`` (a map-side combined
    count).  There are at most ``rows / min_rows`` of them; the list is written once, so using
    it several times does not count again."""
    checkpoint_root(df.sparkSession)
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key"))
            .agg(F.count(F.lit(1)).alias("_hot_rows")).where(F.col("_hot_rows") >= min_rows).checkpoint())


def skew_safe_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``left`` left-joined to ``right`` on one key, safe when one right-side key holds a large
    share of all rows.  The two sides must have no column name in common.

    The rows of a key with at least ``hot_rows`` rows on the right are dealt to slots, one for
    every ``hot_rows`` of them, and the left rows of that key are copied to all its slots; every
    pair still meets exactly once.  A left row that finds its slot empty is dropped there, since
    a hot key has right rows in other slots.  Adaptive execution splits keys that are hot on the
    left, and left rows with a null key are spread over slots of their own.
    """
    if right.count() < hot_rows:
        return left.join(right, F.col(left_key) == F.col(right_key), "left")
    hot = bounded_broadcast(hot_keys(right, right_key, hot_rows).select(
        "_hot_key", F.ceil(F.col("_hot_rows") / hot_rows).alias("_slots")))
    spread = F.pmod(F.monotonically_increasing_id(), F.coalesce("_slots", F.lit(1)))
    dealt = (right.join(hot, F.col(right_key) == F.col("_hot_key"), "left")
             .withColumn("_right_slot", spread).drop("_hot_key", "_slots"))
    slots = F.when(F.col(left_key).isNull(), F.array(F.pmod(F.monotonically_increasing_id(), F.lit(1024)))).otherwise(
        F.sequence(F.lit(0).cast("bigint"), F.coalesce("_slots", F.lit(1)).cast("bigint") - 1))
    copied = (left.join(hot, F.col(left_key) == F.col("_hot_key"), "left")
              .withColumn("_left_slot", F.explode(slots)))
    joined = copied.join(dealt, (F.col(left_key) == F.col(right_key)) & (F.col("_left_slot") == F.col("_right_slot")), "left")
    return (joined.where(F.col("_slots").isNull() | F.col("_right_slot").isNotNull())
            .select(*[F.col(f"`{c}`") for c in left.columns + right.columns]))


def distinct_lookup(lookup: DataFrame, code: str, label: str) -> DataFrame:
    """The distinct (code, label) pairs of a lookup."""
    return lookup.select(code, label).distinct()


def left_join_distinct_lookup(df: DataFrame, key: str, lookup: DataFrame, code: str, label: str,
                              max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join on ``key`` to the distinct (code, label) pairs of ``lookup``.  A code with two
    labels gives two rows; no match gives a null label.  The pair set is broadcast when proven
    small, so a popular code does not pile up in one shuffle partition."""
    pairs = bounded_broadcast(distinct_lookup(lookup, code, label), max_rows).alias("_lk")
    return (df.alias("_df").join(pairs, F.col(f"_df.{key}") == F.col(f"_lk.{code}"), "left")
            .select("_df.*", F.col(f"_lk.{label}")))

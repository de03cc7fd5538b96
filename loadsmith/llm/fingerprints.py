"""Fingerprints of documents: sketches that keep every shingle hash below a fixed threshold.

The sketch of a text is the sorted set of hashes of its five-word shingles that fall into the
lowest `1 / KEEP_ONE_IN` of the range (and the single smallest hash if none does, so that short
texts have one too).  Sketches of parts merge into the sketch of the whole, and because all use
the same threshold, the share of a short text's sketch that occurs in a long one's estimates how
much of the short text the long one contains.

Everything is done by SQL expressions.  Null and empty texts have an empty sketch, which is like
other empty sketches only.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEEP_ONE_IN = 4
_LOWEST = -(1 << 63)
_THRESHOLD = _LOWEST + (1 << 64) // KEEP_ONE_IN


def words(text: Column) -> Column:
    """Lower-cased words between white space, as an array."""
    return F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), "[ \\t\\n\\x0B\\f\\r]+")


def sketch(words: Column) -> Column:
    """The sketch of an array of words.  Pass a column that is computed already: it is used often."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    some = (F.size(words) > 1) | (F.get(words, F.lit(0)) != "")
    return F.when(some, hashes)


def thresholded(hashes: Column) -> Column:
    """Keep the distinct hashes below the threshold, or else the smallest."""
    low = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < F.lit(_THRESHOLD))))
    kept = F.when(F.exists(hashes, lambda h: h < F.lit(_THRESHOLD)), low).otherwise(F.array(F.array_min(hashes)))
    return F.coalesce(F.when(hashes.isNotNull(), kept), F.array().cast("array<bigint>"))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts together (shingles across the seam aside)."""
    return thresholded(F.when(F.size(a) + F.size(b) > 0, F.array_union(a, b)))


def with_sketch(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of column `text` as column `name`."""
    return (frame.withColumn("_words", words(F.coalesce(text, F.lit(""))))
            .withColumn("_hashes", sketch(F.col("_words"))).drop("_words")
            .withColumn(name, thresholded(F.col("_hashes"))).drop("_hashes"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the smaller sketch that occurs in the other: 0 to 1."""
    least = F.least(F.size(a), F.size(b))
    return (F.when(least > 0, F.size(F.array_intersect(a, b)) / least)
            .otherwise((F.size(a) == F.size(b)).cast("double")))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


#: Ranges that the ids are cut into at quantiles, and rows aimed at in a cell of such a range.
ID_RANGES = 64
CELL_ROWS = 1000


def with_next(frame: DataFrame, order: str, columns: dict[str, str]) -> DataFrame:
    """Add columns of the next row in ascending order of `order`; after the last row comes the first.

    `columns` maps existing columns to the names for the next row's values.  Rows are dealt to
    cells of neighbouring ids, and the first row of each cell is also lent to the cell before, so
    no task sorts more than a cell and each row is shuffled once.  Null ids come first; rows with
    equal ids are in the order of the given columns.
    """
    frame = frame.withColumn("_id", F.coalesce(F.col(order).cast("long"), F.lit(_LOWEST)))
    ids = frame.select("_id")
    steps = [i / ID_RANGES for i in range(ID_RANGES + 1)]
    found = ids.agg(F.percentile_approx("_id", steps, 10_000).alias("edges"), F.count("*").alias("n"),
                    F.min("_id").alias("low"), F.max("_id").alias("high")).first()
    if not found.n:
        edges, per_range = [0, 1], 1
    else:
        edges = sorted({found.low, *found.edges, found.high})
        per_range = max(1, min(found.n // (CELL_ROWS * ID_RANGES), 2000))
    edge = F.array(*(F.lit(x).cast("long") for x in edges))
    place = F.size(F.filter(edge, lambda x: x <= F.col("_id"))).cast("long")
    low = F.get(edge, F.col("_range") - 1).cast("double")
    high = F.coalesce(F.get(edge, F.col("_range")).cast("double"), low + 1)
    part = F.least(F.floor((F.col("_id").cast("double") - low) / F.greatest(high - low, F.lit(1.0)) * per_range), F.lit(per_range - 1))
    with_cell = lambda rows: rows.withColumn("_range", place).withColumn("_cell", F.col("_range") * per_range + part).drop("_range")

    cells = with_cell(ids).groupBy("_cell").agg(F.min("_id").alias("_id"))
    in_order = Window.orderBy("_cell")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lent = cells.select("_id", F.coalesce(F.lag("_cell").over(in_order), F.last("_cell").over(everything)).alias("_before"))
    # At most ID_RANGES * 2000 cells, so the list of their first ids stays small.
    stay = F.struct(F.col("_cell").alias("cell"), F.lit(0).alias("guest"))
    visit = F.struct(F.col("_before").alias("cell"), F.lit(1).alias("guest"))
    rows = (with_cell(frame).join(F.broadcast(lent), "_id", "left")
            .withColumn("_to", F.explode(F.when(F.col("_before").isNull(), F.array(stay)).otherwise(F.array(stay, visit))))
            .drop("_cell", "_before"))
    along = Window.partitionBy("_to.cell").orderBy("_to.guest", "_id", *columns)
    return (rows.select("*", *(F.lead(c).over(along).alias(name) for c, name in columns.items()))
            .where("_to.guest = 0").drop("_to", "_id"))


def edited_text(text: Column, other: Column) -> Column:
    """The text with its last half replaced by as many characters from the beginning of another."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.left(text, F.char_length(text) - half), F.left(F.coalesce(other, F.lit("")), half))

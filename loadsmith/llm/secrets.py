"""Secrets in texts, with parts of one credential linked when they stand close together.

Three kinds are reported wherever they occur: `assign` (a value given to a name like password or
token), `access` (cloud access key ids) and `hex` (long runs of hexadecimal digits).  Three more
are too common to report alone: `key` (a bare base64-like string), `identifier` (a user or client
name) and `endpoint` (a web address).  Such a weak candidate is reported only when a complementary
part ends or starts within `SCOPE` characters of it: a secret for a name or an address, a name or an
address for a secret.  Texts are cut into cells as wide as the scope, and both ends of a candidate
are joined with the facing ends of parts in their own and the next cell, so neither a very long text
nor a very long part is a special case.

Everything is done by SQL expressions.  Positions are code points, the end exclusive.  Null and
empty texts have no secrets; a text that occurs in many rows is linked once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsmith.config import checkpoint_root

#: Spans of these kinds always count; the order is that of spans with the same start.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED = 6
#: A web address, a named user or client, or a bare key; told apart by their beginnings.
WEAK_PATTERN = (r"""https?://[^\s"'<>]{4,}"""
                r"""|(?i:user|username|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
                r"""|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]{0,63}[0-9])(?=[0-9a-z+/]{0,63}[A-Z])[A-Za-z0-9+/]{32,}={0,2}""")
KINDS = ["assign", "access", "hex", "key", "identifier", "endpoint"]
SCOPE = 200

_SPANS = "array<struct<start: int, rank: int, end: int>>"


def _spans(text: Column, pattern: str, rank: Column | int, keep=None) -> Column:
    """Leftmost matches that don't overlap, as (start, rank of the kind, end).

    The texts between the matches and the matches themselves give the positions.
    """
    rank = rank if callable(rank) else (lambda match, value=rank: F.lit(value))
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    found = F.filter(pairs, lambda p: p["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state, pair):
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["match"])
        span = F.struct(begin.alias("start"), rank(pair["match"]).alias("rank"), end.alias("end"))
        kept = F.concat(state["spans"], F.array(span))
        return F.struct(end.alias("at"), (F.when(keep(pair["match"]), kept).otherwise(state["spans"]) if keep else kept).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, add)["spans"]).otherwise(F.array().cast(_SPANS))


def _base_spans(text: Column) -> Column:
    assigned = lambda match: F.char_length(F.regexp_extract(match, PATTERNS["assign"], 2)) >= MIN_ASSIGNED
    return F.array_sort(F.concat(_spans(text, PATTERNS["assign"], 0, assigned),
                                 _spans(text, PATTERNS["access"], 1), _spans(text, PATTERNS["hex"], 2)))


def _weak_rank(match: Column) -> Column:
    return (F.when(match.startswith("http://") | match.startswith("https://"), 5)
            .when(match.rlike("[:=][\"' ]*[A-Za-z0-9@._-]"), 4).otherwise(3))


def with_secrets(documents: DataFrame) -> DataFrame:
    """Add the columns base_secrets and linked_secrets: arrays of (start, rank, end), ordered.

    `rank` is the place in KINDS.  Columns of these names are replaced; others stay as they are.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.drop("base_secrets", "linked_secrets")
    text = F.coalesce("text", F.lit(""))
    parts = (documents.select(text.alias("text")).where(F.col("text").rlike(WEAK_PATTERN))
             .select(F.md5("text").alias("text_key"),
                     F.concat(_base_spans(F.col("text")), _spans(F.col("text"), WEAK_PATTERN, _weak_rank)).alias("parts"))
             .dropDuplicates(["text_key"]).select("text_key", F.explode("parts").alias("part"))
             .select("text_key", "part.*", F.col("part.rank").isin(0, 2, 3).alias("secret"),
                     F.floor(F.col("part.start") / SCOPE).alias("cell")).checkpoint())
    base = parts.where("rank < 3")
    weak = parts.where("rank >= 3").alias("w")
    # Of two parts, the later one's start faces the earlier one's end.  Parts that overlap need no link:
    # weak ones never overlap each other, and those that overlap a base span drop out below.
    edge = lambda after, at, *steps: [F.struct(F.lit(after).alias("after"), F.col(at).alias("at"),
                                               (F.floor(F.col(at) / SCOPE) + d).alias("near")) for d in steps]
    edges = weak.select("*", F.explode(F.array(*edge(True, "end", 0), *edge(False, "start", 0))).alias("edge")).alias("w")
    others = parts.select("text_key", "secret", F.explode(F.array(
        *edge(True, "start", -1, 0), *edge(False, "end", 0, 1))).alias("edge")).alias("o")
    close = F.expr("w.text_key = o.text_key AND w.edge.after = o.edge.after AND w.edge.near = o.edge.near AND w.secret <> o.secret "
                   f"AND if(w.edge.after, o.edge.at - w.edge.at, w.edge.at - o.edge.at) BETWEEN 0 AND {SCOPE}")
    near = edges.join(others, close, "left_semi").drop("edge")
    inside = base.select("text_key", "start", "end", F.explode(F.sequence("cell", F.floor((F.col("end") - 1) / SCOPE))).alias("cell")).alias("b")
    spans_cells = near.select(
        "*", F.explode(F.sequence("cell", F.floor((F.col("end") - 1) / SCOPE))).alias("covered")).alias("w")
    overlapping = (spans_cells.join(inside, F.expr(
        "w.text_key = b.text_key AND w.covered = b.cell AND w.start < b.end AND b.start < w.end"), "left_semi")
        .select("text_key", "start").distinct())
    linked = (near.join(overlapping, ["text_key", "start"], "left_anti")
              .groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "rank", "end"))).alias("linked_secrets")))
    return (documents.select("*", _base_spans(text).alias("base_secrets"), F.md5(text).alias("text_key"))
            .join(linked, "text_key", "left").drop("text_key")
            .withColumn("linked_secrets", F.coalesce("linked_secrets", F.array().cast(_SPANS))))


def spans_as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by `mask`; spans that touch or overlap share one."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state, span):
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = (span["start"] > state["at"]) | (F.size(state["parts"]) == 0)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["parts"], F.array(gap, F.lit(mask)))).otherwise(state["parts"]).alias("parts"))

    finish = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, finish)).otherwise(text)

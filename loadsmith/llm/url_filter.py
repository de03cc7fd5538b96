"""Allow or block web pages by url: a few ordered rules, then a large block list.

The block list holds hosts (which cover their subdomains) and single pages (host and path).  It is
kept as sorted arrays of 64-bit xxhash digests.  A url is looked up under its host, every parent
domain, and its host with path: the distinct lookups are dealt to shards by digest, each task
writes its shard's digests to a file, maps it into memory, finds the lookups by binary search, and
compares the stored text, so that two texts with one digest are never confused.  Shards hold a
bounded number of entries and lookups, whatever the size of the list.

A null url, or one without "://", has an empty host and path; no rule fits it and no list holds it.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or null.

    A rule like "example.com/en/" fits its host and all subdomains if the path starts with "/en/".
    """
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _lookups(host: Column, path: Column) -> Column:
    """The host, its parent domains, and the page itself."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.filter(F.array_distinct(F.concat(domains, F.array(F.concat(host, path)))), lambda x: x != "")


def listed(hosts: DataFrame, block_list: DataFrame) -> DataFrame:
    """The distinct (host, path) pairs of `hosts` that the column `entry` of `block_list` covers."""
    wanted = (hosts.select("host", "path").distinct()
              .select("host", "path", F.explode(_lookups(F.col("host"), F.col("path"))).alias("entry")))
    texts = wanted.select("entry").distinct()
    entries = block_list.select("entry").where("entry is not null").distinct()
    shards = 1 + max(texts.count(), entries.count()) // SHARD_ROWS
    digest = F.xxhash64("entry")
    sharded = lambda rows: rows.select("entry", digest.alias("digest"), F.pmod(F.shiftright(digest, 20), F.lit(shards)).alias("shard"))
    found = (sharded(texts).groupBy("shard").cogroup(sharded(entries).groupBy("shard"))
             .applyInArrow(probe, "entry string"))
    return wanted.join(found, "entry", "left_semi").select("host", "path").distinct()


def probe(lookups: pa.Table, entries: pa.Table) -> pa.Table:
    """The lookups whose text is among the entries; both have the columns entry and digest."""
    if not len(entries) or not len(lookups):
        return lookups.select(["entry"]).slice(0, 0)
    entries = entries.sort_by("digest")
    with tempfile.NamedTemporaryFile(prefix="digests-") as file:
        entries["digest"].to_numpy().tofile(file.name)
        digests = np.memmap(file.name, np.int64, "r")
        wanted = lookups["digest"].to_numpy()
        place, end = np.searchsorted(digests, wanted, "left"), np.searchsorted(digests, wanted, "right")
        hit = np.zeros(len(wanted), bool)
        open_ = np.flatnonzero(place < end)
        while len(open_):       # more than one step only where entries share a digest
            same = pc.equal(entries["entry"].take(pa.array(place[open_])), lookups["entry"].take(pa.array(open_)))
            same = same.to_numpy(zero_copy_only=False) if isinstance(same, pa.Array) else same.to_numpy()
            hit[open_[same.astype(bool)]] = True
            place[open_] += 1
            open_ = open_[~same.astype(bool) & (place[open_] < end[open_])]
        del digests
    return lookups.select(["entry"]).filter(pa.array(hit))


def judged(pages: DataFrame, allow: list[str], block: list[str], block_list: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to rows with a column url.

    The longest fitting rule decides; without one, a page is blocked if the block list covers it.
    Columns of these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    pages = pages.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allow, *block]))
    bad = listed(pages.where("rule is null"), block_list).withColumn("_listed", F.lit(True))
    by_rule = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
    return (pages.join(bad, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce(by_rule, F.when(F.col("_listed"), "block"), F.lit("allow"))).drop("_listed"))


def hosts_with_words(pages: DataFrame, words: list[str]) -> DataFrame:
    """A block list of the hosts in `pages` that have one of the words as a part of a label."""
    host = url_host(F.col("url"))
    return pages.select(host.alias("entry")).distinct().where(F.col("entry").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)"))

"""License texts in documents, found by patience alignment with templates.

Where a document has most of a template's words, the words around each occurrence of the one that
is rarest there are aligned with the template: words that occur once in both are anchors, the
longest increasing run of anchors is kept, and the gaps between them are aligned in the same way.
The coverage is the share of the template's words that found a partner.

A template can hold one phrase in braces, such as the name and version of the license.  It must stand
in the document word for word; the rest is aligned on both sides of it.

Words are lower-cased letters and digits.  A document can hold several licenses, or one several
times.  Null and empty texts hold none; templates without words are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loadsmith.llm.license_texts import NOTICES
from loadsmith.llm.words import ALPHANUMERIC, Words, blocks, text_bytes

MIN_COVERAGE = 0.8


def increasing_run(values: list[int]) -> list[int]:
    """Positions of a longest strictly increasing subsequence, by patience sorting."""
    tops, piles, before = [], [], []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value), piles.append(i)
        else:
            tops[pile], piles[pile] = value, i
    run, at = [], piles[-1] if piles else -1
    while at >= 0:
        run.append(at)
        at = before[at]
    return run[::-1]


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Pairs (place in text, place in template) of equal words, increasing in both."""
    pairs, open_ = [], [(0, len(text), 0, len(template))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {text[i]: i for i in range(a, b) if here[text[i]] == 1}
        anchors = [(place[template[j]], j) for j in range(c, d) if there[template[j]] == 1 and template[j] in place]
        kept = [anchors[i] for i in increasing_run([i for i, _ in anchors])]
        pairs += kept
        if kept:
            edges = [(a - 1, c - 1), *kept, (b, d)]
            open_ += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges[:-1], edges[1:])]
    return sorted(pairs)


def split_notice(notice: str) -> list[str]:
    """The text before the phrase in braces, the phrase, and the text after it."""
    return re.split("[{}]", notice) if re.fullmatch(r"[^{}]*\{[^{}]*\}[^{}]*", notice) else [notice, "", ""]


def find_notice(words: list, template: list, min_coverage: float, phrase: slice = slice(0, 0)) -> list[tuple[int, int, float]]:
    """Where a text holds a template: (first word, end, coverage), best first where they overlap.

    `phrase` is the part of the template that must stand in the text word for word.
    """
    places: dict = {}
    wanted = set(template)
    for i, word in enumerate(words):
        if word in wanted:
            places.setdefault(word, []).append(i)
    spare = max(2, len(template) // 4)
    need = int(np.ceil(min_coverage * len(template) - 1e-9))
    found = []
    if phrase.stop > phrase.start:
        exact = template[phrase]
        for at in places.get(exact[0], ()):
            end = at + len(exact)
            if words[at:end] == exact:
                first = max(0, at - phrase.start - spare)
                pairs = [(first + i, j) for i, j in align(words[first:at], template[:phrase.start])]
                pairs += [(at + k, phrase.start + k) for k in range(len(exact))]
                pairs += [(end + i, phrase.stop + j) for i, j in align(
                    words[end:end + len(template) - phrase.stop + spare], template[phrase.stop:])]
                if len(pairs) >= need:
                    found.append((pairs[0][0], pairs[-1][0] + 1, len(pairs) / len(template)))
    else:
        # At most this many template words are missing, so one of the rarest few must be there.
        ranked = sorted(set(template), key=lambda w: (len(places.get(w, ())), template.index(w)))
        tries, missing = [], 0
        for word in ranked:
            tries += [i - template.index(word) for i in places.get(word, ())]
            missing += template.count(word)
            if missing > len(template) - need:
                break
        for start in sorted(set(tries)):
            first = max(0, start - spare)
            pairs = align(words[first:max(0, start + len(template) + spare)], template)
            if len(pairs) >= need:
                found.append((first + pairs[0][0], first + pairs[-1][0] + 1, len(pairs) / len(template)))
    kept: list[tuple[int, int, float]] = []
    end = -1
    for match in sorted(set(found), key=lambda m: (m[0], -m[2], m[1])):
        if match[0] >= end:
            kept.append(match)
        elif match[2] > kept[-1][2]:
            kept[-1] = match
        end = kept[-1][1]
    return kept


def license_notices(documents: DataFrame, notices: dict[str, str] = NOTICES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row (doc_id, license, first_word, end_word, coverage) for each notice in each document."""
    names = [name for name, text in notices.items() if text]
    parts = Words(*text_bytes(pa.array([p for n in names for p in split_notice(notices[n])], pa.string())), ALPHANUMERIC)
    templates = [(n, parts.hashes[a:d], slice(int(b - a), int(c - a))) for n, a, b, c, d in zip(
        names, parts.first[:-1:3], parts.first[1::3], parts.first[2::3], parts.first[3::3]) if d > a]
    vocabulary = np.unique(parts.hashes)
    # How often each word occurs in each template, and whether its phrase has it.
    sizes, telling = np.zeros((2, len(templates), len(vocabulary)))
    for i, (_, template, phrase) in enumerate(templates):
        np.add.at(sizes[i], np.searchsorted(vocabulary, template), 1)
        telling[i, np.searchsorted(vocabulary, template[phrase])] = 1

    def scan(batches):
        seen = np.zeros(1 << 16, bool)
        seen[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
        for batch, data, offsets in blocks(batches, "text"):
            words, rows = Words(data, offsets, ALPHANUMERIC), []
            known = np.flatnonzero(seen[(words.hashes & np.uint64(0xFFFF)).astype(np.int64)])
            place = np.minimum(np.searchsorted(vocabulary, words.hashes[known]), len(vocabulary) - 1)
            here = vocabulary[place] == words.hashes[known]
            texts = np.searchsorted(words.first, known[here], "right") - 1
            texts, place = np.divmod(np.unique(texts * len(vocabulary) + place[here]), max(len(vocabulary), 1))
            for i, (name, template, phrase) in enumerate(templates):
                covered = np.bincount(texts, sizes[i, place], minlength=batch.num_rows)
                told = np.bincount(texts, telling[i, place], minlength=batch.num_rows) == telling[i].sum()
                for row in np.flatnonzero(told & (covered >= min_coverage * len(template) - 1e-9)):
                    text = words.hashes[words.first[row]:words.first[row + 1]].tolist()
                    rows += [(int(row), name, *match) for match in find_notice(text, template.tolist(), min_coverage, phrase)]
            rows.sort(key=lambda r: (r[0], r[2], r[1]))
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.float64())],
                ["doc_id", "license", "first_word", "end_word", "coverage"])

    return documents.select("doc_id", "text").mapInArrow(scan, T.StructType([
        T.StructField("doc_id", documents.schema["doc_id"].dataType), T.StructField("license", T.StringType()),
        T.StructField("first_word", T.LongType()), T.StructField("end_word", T.LongType()),
        T.StructField("coverage", T.DoubleType())]))

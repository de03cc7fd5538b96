"""Conversation repair against a search over all edits."""

import hashlib
import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadsmith.llm import conversations

#: Made-up turns: (turn, role, text).
TEXTS = ["Fine.", "No end", " ", "", "Why?\n", "Yes!", "odd . x"]


def cheapest_repair(turns):
    """Lowest cost, then least letters, over every way to edit the turns (role, text, fault)."""
    done = []
    frontier = [(0, "", "", 0, ())]
    limit = 3 * len(turns)                  # deleting everything is always possible
    best = {}                               # (turns used, last role) -> cheapest cost and letters
    while frontier:
        i, shape, letters, cost, out = frontier.pop()
        if cost > limit or not re.fullmatch(r"s?(ua)*u?", shape):
            continue
        # Only the last role and whether there is any decide what may follow.
        state = (i, shape[-1:] if shape else "")
        if state in best and best[state] < (cost, letters):
            continue
        best[state] = (cost, letters)
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", shape):
            done.append((cost, letters, out))
            limit = min(limit, cost)
        for role in ("user", "assistant"):
            frontier.append((i, shape + role[0], letters + "I", cost + 2, (*out, role + ":")))
        if i < len(turns):
            role, text, fault = turns[i]
            frontier.append((i + 1, shape, letters + "D", cost + 3, out))
            if fault not in ("blank", "duplicate"):
                late = fault == "truncated"
                frontier.append((i + 1, shape + (role[:1] or "?"), letters + "K", cost + late, (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    frontier.append((i + 1, shape + new[0], letters + "R", cost + 2 + late, (*out, f"{new}:{text}")))
    return min(done)


def summary_by_brute_force(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        ending = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not ending else "duplicate" if (role, text) in seen else
                 "truncated" if ending[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, letters, out = cheapest_repair(turns)
    numbers = {t for t, _, _ in rows if t is not None}
    count = lambda kind: sum(f == kind for _, _, f in turns)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count("blank"), count("duplicate"),
            count("truncated"), illegal, cost, letters, hashlib.sha256("\n".join(out).encode()).hexdigest())


turn = st.tuples(st.none() | st.integers(0, 5), st.sampled_from(["system", "user", "assistant", "user", "tool", "", None]),
                 st.sampled_from([*TEXTS, None]))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(turn, min_size=1, max_size=7), min_size=60, max_size=60))
def test_repairs_equal_a_search_over_all_edits(spark, made):
    rows = [(i, *t, "other") for i, turns in enumerate(made) for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    found = {r[0]: tuple(r)[1:] for r in conversations.repair_summary(table).collect()}
    assert found == {i: summary_by_brute_force(turns) for i, turns in enumerate(made)}


def test_turns_after_repair_are_sound_and_match_the_summary(spark):
    # Made up: one long conversation with a fault every few turns, over many Arrow batches.
    roles = ["user", "assistant", "assistant", "system", "user"]
    rows = [("long", i, roles[i % 5], f"Turn {i % 701}{'.' if i % 3 else ''}") for i in range(25_000)]
    rows += [("short", 1, "user", "Alone."), (None, 1, "user", "No conversation.")]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    edits = sorted(conversations.repaired_turns(table).collect(), key=lambda r: (r.conv_id, r.step))
    summary = {r.conv_id: r for r in conversations.repair_summary(table).collect()}
    assert set(summary) == {"long", "short"}
    for conv_id, steps in groupby(edits, lambda r: r.conv_id):
        steps = list(steps)
        kept = [r for r in steps if r.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in kept))
        assert "".join(r.edit for r in steps) == summary[conv_id].audit
        digest = hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in kept).encode()).hexdigest()
        assert digest == summary[conv_id].repaired_sha256
        assert sum(r.edit != "I" for r in steps) == sum(r[0] == conv_id for r in rows)
    assert summary["short"].audit == "KI"


def test_only_some_cost_vectors_are_kept(spark):
    rows = [(1, i, "user", f"Turn {i}.") for i in range(10_000)]
    prepared = conversations._prepared(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert prepared.where("costs is not null").count() == 100


@pytest.mark.parametrize("kind", ["conv_id long, turn long, role string, text string"])
def test_no_conversations(spark, kind):
    assert conversations.repair_summary(spark.createDataFrame([], kind)).isEmpty()

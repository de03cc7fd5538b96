"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn, or
no turns at all.  Turns can be faulty: blank, a duplicate of an earlier one, or truncated (not ending
in a sentence mark); the first that applies counts.  The edits, by their letters:

    D  delete the turn                                  cost 3; the only edit for blank and duplicate turns
    I  insert an empty user or assistant turn           cost 2
    K  keep the turn                                    cost 0, or 1 if truncated
    R  keep the text under the role that is due here    cost 2, or 3 if truncated

Among the cheapest repairs, the one whose letters come first in ASCII order is taken.

The costs are found from the last turn backwards: for each state (what the repaired turns so far end
in), the cost of finishing from here.  Only some of these cost vectors are kept, at distances 0, 1, 4, 9, ...
from the end.  Walking forward, the stretch up to the next kept vector is worked out again, and
every step takes the first letter that lies on a cheapest repair.  So a conversation of n turns needs
memory for about 2 * sqrt(n) of them.  Both passes stream rows that Spark has sorted (and spilled, if
need be) after a single shuffle; a very long conversation is read by one task but never held in it.

Turns are ordered by `turn` (null first), then role and text.  Null roles and texts count as one
blank.  Rows without a conv_id are left out; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSERT, RENAME, DELETE = 2, 2, 3
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the turn that is due in each state.
DUE = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60

_FIELDS = ["conv_id", "turn", "role", "text", "fault", "costs"]


class Turn(NamedTuple):
    conv_id: object
    turn: int | None
    role: str
    text: str
    fault: str | None
    costs: list[int] | None


class Edit(NamedTuple):
    """One edit; `turn` is None for an inserted turn, role and text are None for a deleted one."""

    letter: str
    turn: Turn | None
    role: str | None
    text: str | None


def with_inserts(costs: list[int]) -> list[int]:
    """Costs in each state when turns may be inserted first."""
    return [min(costs[s], INSERT + costs[DUE[s]], 2 * INSERT + costs[DUE[DUE[s]]]) for s in range(4)]


#: Costs after the last turn: a sound conversation ends before any turn or after an assistant's.
AT_END = with_inserts([0, NEVER, NEVER, 0])


def kept_state(state: int, role: str) -> int | None:
    """The state after a turn kept as it is, if it may stand here."""
    found = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1])
    return found if found == DUE[state] or (found == SYSTEM and state == START) else None


def steps(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a turn in ASCII order: letter, cost and the state after it."""
    yield "D", DELETE, state
    if turn.fault not in ("blank", "duplicate"):
        late = int(turn.fault == "truncated")
        kept = kept_state(state, turn.role)
        if kept is not None:
            yield "K", late, kept
        yield "R", RENAME + late, DUE[state]


def costs_before(turn: Turn, after: list[int]) -> list[int]:
    """The cost of finishing from before a turn in each state, given the costs after it."""
    return with_inserts([min(cost + after[then] for _, cost, then in steps(turn, state)) for state in range(4)])


def _edits(turns: Iterator[Turn]) -> Iterator[Edit]:
    """The edits of one conversation, whose turns carry the kept cost vectors."""
    state, stretch = START, []
    for turn in turns:
        stretch.append(turn)
        if turn.costs is None:
            continue
        vectors = [turn.costs]
        for t in reversed(stretch):
            vectors.append(costs_before(t, vectors[-1]))
        for t in stretch:
            here, after = vectors.pop(), vectors[-1]
            while True:
                letter, then = next(_tight(t, state, here, after))
                if letter != "I":
                    break
                state = then
                yield Edit("I", None, ROLE[state], "")
            state = then
            role = {"D": None, "K": t.role, "R": ROLE.get(state)}[letter]
            yield Edit(letter, t, role, None if letter == "D" else t.text)
        stretch = []
    while state not in (START, ASSISTANT):
        state = DUE[state]
        yield Edit("I", None, ROLE[state], "")


def _tight(turn: Turn, state: int, here: list[int], after: list[int]) -> Iterator[tuple[str, int]]:
    """The edits that lie on a cheapest repair, in ASCII order."""
    delete, *others = steps(turn, state)
    for letter, cost, then in (delete, ("I", INSERT, DUE[state]), *others):
        if here[state] == cost + (here if letter == "I" else after)[then]:
            yield letter, then


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[Turn]:
    for batch in batches:
        yield from map(Turn._make, zip(*(column.to_pylist() for column in batch.columns)))


def _with_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns from last to first, with the costs after them where these are kept."""
    conv_id, costs, distance, root = None, AT_END, 0, 0
    for batch in batches:
        found = []
        for turn in _turns([batch]):
            if turn.conv_id != conv_id:
                conv_id, costs, distance, root = turn.conv_id, AT_END, 0, 0
            kept = distance == root * root
            found.append(costs if kept else None)
            root += kept
            distance += 1
            costs = costs_before(turn, costs)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.int64()))], _FIELDS)


def _prepared(conversations: DataFrame) -> DataFrame:
    """All turns with their faults and the kept cost vectors; each conversation in one partition, in order."""
    blank = r"\x20\x09-\x0D"
    rows = (conversations.where("conv_id is not null")
            .select("conv_id", F.col("turn").cast("long").alias("turn"),
                    *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
            .repartition("conv_id"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (F.when(~F.col("text").rlike(f"[^{blank}]"), "blank").when(F.col("earlier") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{blank}]*\z"), "truncated"))
    rows = rows.withColumn("earlier", earlier).select("conv_id", "turn", "role", "text", fault.alias("fault"),
                                                      F.lit(None).cast("array<long>").alias("costs"))
    # A duplicate follows the turn it repeats, also where both have the same number.
    place = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text"), F.asc(F.coalesce(F.col("fault") == "duplicate", F.lit(False)))]
    back = [F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc(F.coalesce(F.col("fault") == "duplicate", F.lit(False)))]
    return rows.sortWithinPartitions("conv_id", *back).mapInArrow(_with_costs, rows.schema).sortWithinPartitions("conv_id", *place)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation (conv_id, turn, role, text).

    Returns conv_id, step (from 1), edit, fault, turn, role and text: role and text are those after the
    edit, null for deleted turns; the turn number of inserted ones is null.
    """
    rows = _prepared(conversations)
    schema = T.StructType([rows.schema["conv_id"]]).add("step", "long").add("edit", "string").add("fault", "string").add(
        "turn", "long").add("role", "string").add("text", "string")

    def edit(batches):
        def lines():
            for conv_id, turns in groupby(_turns(batches), lambda t: t.conv_id):
                for step, (letter, turn, role, text) in enumerate(_edits(turns), 1):
                    yield conv_id, step, letter, turn and turn.fault, turn and turn.turn, role, text

        yield from _in_batches(lines(), schema)

    return rows.mapInArrow(edit, schema)


def repair_summary(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired turns.

    * gaps: turn numbers missing between the first and the last
    * blank, duplicate, truncated: faulty turns
    * illegal: adjacent turns whose roles may not follow each other
    * cost, audit: the cost and the letters of the repair
    * repaired_sha256: of the repaired turns as `role:text`, one per line
    """
    rows = _prepared(conversations)
    schema = T.StructType([rows.schema["conv_id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")

    def summarise(batches):
        def lines():
            for conv_id, turns in groupby(_turns(batches), lambda t: t.conv_id):
                yield conv_id, *_summary(turns)

        yield from _in_batches(lines(), schema)

    return rows.mapInArrow(summarise, schema)


def _summary(turns: Iterator[Turn]) -> tuple[int | str, ...]:
    faults = {None: 0, "blank": 0, "duplicate": 0, "truncated": 0}
    illegal = cost = numbered = 0
    first = last = before = None
    letters, digest, empty = [], hashlib.sha256(), True
    for letter, turn, role, text in _edits(turns):
        letters.append(letter)
        if letter != "D":
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
        cost += {"D": DELETE, "I": INSERT, "K": 0, "R": RENAME}[letter]
        if turn is None:
            continue
        cost += letter != "D" and turn.fault == "truncated"
        faults[turn.fault] += 1
        illegal += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
        before = turn.role[:1]
        if turn.turn is not None and turn.turn != last:
            first, last, numbered = turn.turn if first is None else first, turn.turn, numbered + 1
    gaps = last - first + 1 - numbered if numbered else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(letters), digest.hexdigest()


def _in_batches(lines: Iterator[tuple], schema: T.StructType, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches; Spark casts the columns to the types of the schema."""
    names, waiting = schema.names, []
    kinds = {"long": pa.int64(), "string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(column, kinds[field.dataType.simpleString()])
                                           for column, field in zip(zip(*waiting), schema.fields)], names)

    for line in lines:
        waiting.append(line)
        if len(waiting) == size:
            yield batch()
            waiting = []
    if waiting:
        yield batch()

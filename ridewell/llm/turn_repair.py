"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A sound conversation may open with a system turn and then alternates between user and
assistant.  The cheapest edits come from a table of costs: for each place in a conversation
and each turn that may have come before it, the least cost of what is left.  Such a column of
four costs, less its smallest, is one of a few vectors, so the way from one column to the
next is looked up for whole blocks of turns at once.  The edits are then read off block by
block, working out the columns inside a block again from the one behind it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4
SPACES = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
#: What may have come before: nothing, or a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that can always follow each of these.
NEXT = (USER, USER, ASSISTANT, USER)
#: Costs at the end of a conversation, where a user turn lacks its answer and a system turn both.
END = (0, 2 * INSERT, INSERT, 0)
#: Kinds of turns: 0 must go, 1 to 8 are 1 + twice the role (START: another one) + 1 if cut short, and 9 is none.
KINDS, NONE = 10, 9
OUT = pa.struct([("role", pa.string()), ("text", pa.string())])


def options(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn that may follow ``state``: letter, cost and the state they lead to."""
    yield ("", 0, state) if kind == NONE else ("D", DELETE, state)
    if 0 < kind < NONE:
        role, short = divmod(kind - 1, 2)
        if role == NEXT[state] or (role == SYSTEM and state == START):
            yield "K", KEEP + short * CUT_SHORT, role
        yield "R", REROLE + short * CUT_SHORT, NEXT[state]


def column(kind: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from a turn on, given those from the next turn on."""
    costs = [min(cost + behind[to] for _, cost, to in options(kind, state)) for state in range(4)]
    for _ in range(4):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All columns that occur, less their smallest cost, and where each block of kinds leads from each.

    A block's code has the kind of its first turn as its highest digit.
    """
    known, to, more = {END: 0}, [], []
    for vector in (columns := [END]):
        for kind in range(KINDS):
            costs = column(kind, vector)
            least = min(costs)
            new = tuple(cost - least for cost in costs)
            if new not in known:
                known[new] = len(columns)
                columns.append(new)
            to.append(known[new])
            more.append(least)
    one, cost = np.array(to).reshape(-1, KINDS), np.array(more).reshape(-1, KINDS)
    leads, costs = one, cost
    for _ in range(BLOCK - 1):
        # One more turn in front of the block.
        costs = (costs[:, None, :] + cost[leads].transpose(0, 2, 1)).reshape(len(columns), -1)
        leads = one[leads].transpose(0, 2, 1).reshape(len(columns), -1)
    return columns, leads, costs


@cache
def expand(kinds: tuple[int, ...], behind: int, state: int) -> tuple[str, tuple[tuple[int, int], ...], int]:
    """Edits of a block that is entered in ``state`` and followed by column ``behind``.

    Of equally cheap edits the alphabetically first are taken.  Returns their letters, the turns
    they leave (place in the block or -1 if new, and new role or 0 if unchanged) and the last state.
    """
    columns = [tables()[0][behind]]
    for kind in reversed(kinds):
        columns.append(column(kind, columns[-1]))
    letters, turns, at = "", [], 0
    while at < len(kinds):
        left, after = columns[len(kinds) - at], columns[len(kinds) - at - 1]
        ways = [(letter, to) for letter, cost, to in options(kinds[at], state) if cost + after[to] == left[state]]
        if INSERT + left[NEXT[state]] == left[state]:
            ways.append(("I", NEXT[state]))
        letter, state = min(ways)
        letters += letter
        if letter not in ("", "D"):
            turns.append((-1 if letter == "I" else at, 0 if letter == "K" else state))
        at += letter != "I"
    return letters, tuple(turns), state


def cheapest_edits(kinds: list[int]) -> tuple[int, str, list[tuple[int, int]]]:
    """Cost and letters of the cheapest edits of a conversation, and the turns they leave."""
    columns, leads, costs = tables()
    at = -(-len(kinds) % BLOCK)
    kinds = [NONE] * -at + kinds
    blocks = [tuple(kinds[i : i + BLOCK]) for i in range(0, len(kinds), BLOCK)]
    behind, total = [0], 0
    for block in reversed(blocks):
        code = sum(kind * KINDS**i for i, kind in enumerate(reversed(block)))
        total += int(costs[behind[-1], code])
        behind.append(int(leads[behind[-1], code]))
    total += columns[behind.pop()][START]
    letters, turns, state = [], [], START
    for block, after in zip(blocks, reversed(behind), strict=True):
        found, left, state = expand(block, after, state)
        letters.append(found)
        turns += [(at + i if i >= 0 else -1, role) for i, role in left]
        at += BLOCK
    while END[state]:
        letters.append("I")
        state = NEXT[state]
        turns.append((-1, state))
    return total, "".join(letters), turns


def _kinds(flat: pa.StructArray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every turn its kind, its fault (1 blank, 2 repeated, 3 cut short, else 0) and its role's initial.

    ``of`` numbers the conversation that each turn belongs to.
    """
    role, text = flat.field("role").dictionary_encode(), flat.field("text").dictionary_encode()
    last = pc.utf8_slice_codeunits(pc.utf8_rtrim(text.dictionary, SPACES), -1)
    blank, ended = (pc.is_in(last, pa.array(values)).to_numpy(zero_copy_only=False) for values in ([""], list(".!?")))
    place = text.indices.to_numpy()
    rows = np.stack([of, role.indices.to_numpy(), place], axis=1)
    repeated = np.ones(len(rows), bool)
    if len(rows):
        repeated[np.unique(rows, axis=0, return_index=True)[1]] = False
    fault = np.select([blank[place], repeated, ~ended[place]], [1, 2, 3], 0) if len(rows) else np.zeros(0, int)
    initials = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
    initial = np.array([initials.get(name[:1], START) for name in role.dictionary.to_pylist()], int)[role.indices.to_numpy()]
    return np.where((fault == 1) | (fault == 2), 0, 1 + 2 * initial + (fault == 3)), fault, initial


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = pa.array([None, "system", "user", "assistant"])
    for batch in batches:
        lists = batch["turns"]
        sizes = pc.list_value_length(lists).to_numpy()
        edges = np.concatenate([[0], np.cumsum(sizes)])
        flat, of = lists.flatten(), np.repeat(np.arange(len(sizes)), sizes)
        kinds, fault, initial = _kinds(flat, of)
        sound = np.isin(initial[:-1] * 4 + initial[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        illegal = np.bincount(of[1:][~sound & (of[1:] == of[:-1])], minlength=len(sizes))
        counts = [np.bincount(of[fault == i], minlength=len(sizes)) for i in (1, 2, 3)]
        results = [cheapest_edits(kinds[start:end].tolist()) for start, end in itertools.pairwise(edges.tolist())]
        lengths = [len(turns) for _, _, turns in results]
        place = np.array([start + i if i >= 0 else -1 for start, (_, _, turns) in zip(edges, results) for i, _ in turns], int)
        role = pa.array([role for _, _, turns in results for _, role in turns], pa.int32())
        left = flat.take(pa.array(place, mask=place < 0))
        repaired = pa.StructArray.from_arrays(
            [pc.coalesce(names.take(role), left.field("role")), pc.fill_null(left.field("text"), "")], fields=list(OUT)
        )
        yield pa.record_batch({
            "conv_id": batch["conv_id"], "gaps": batch["gaps"],
            **{name: pa.array(count, pa.int64()) for name, count in zip(("blank", "duplicate", "truncated", "illegal"), (*counts, illegal), strict=True)},
            "cost": pa.array([cost for cost, _, _ in results], pa.int64()), "audit": pa.array([letters for _, letters, _ in results], pa.string()),
            "repaired": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), repaired),
        })


def repair_turns(turns: DataFrame) -> DataFrame:
    """Report the faults of every conversation and repair it at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are
    taken by number, those without one first, then by role and text; a null role or text
    counts as one space, and turns without a conv_id form a conversation.

    Returns one row per conversation: ``gaps`` (numbers missing between its first and last turn);
    ``blank``, ``duplicate`` (same role and text as an earlier turn) and ``truncated`` turns (last
    character not ``.``, ``!`` or ``?``), each turn counting for its first fault; ``illegal`` pairs of
    neighbours; ``cost`` and ``audit``, the letters of its edits in order; and ``repaired``, the roles
    and texts that are left.  Edits are Keep, Rerole (to user or assistant), Delete, which blank and
    repeated turns need, and Insert, which adds a turn without text.  Of the cheapest, the
    alphabetically first are taken.  A conversation is one row of the result, so it has to fit in one.
    """
    turn = F.struct("turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    found = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    conv = turns.schema["conv_id"].dataType.simpleString()
    return found.select("conv_id", gaps.alias("gaps"), "turns").mapInArrow(
        _repair,
        f"conv_id {conv}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired array<struct<role: string, text: string>>",
    )

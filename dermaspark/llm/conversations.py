"""Repair conversations so that user and assistant take turns, at the least cost.

Every turn becomes a symbol for its role and fault, and a conversation the sequence of
its symbols. A repaired conversation has roles as in ``(s?(ua)+)?``: nothing, or
perhaps a system turn and then pairs of user and assistant. The cheapest way to finish
a conversation from some turn on depends only on the symbols from there to the end and
on the state of that grammar. Sequences that end alike therefore share the nodes of an
automaton, and the least cost and the best edit are found once for each node and
state, across all conversations.

The automaton is never held as a whole: sequences sorted from their ends have their
shared nodes in common with the one before, so a task keeps the nodes of one only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dermaspark.llm.storage import saved

#: Costs of changing a role, inserting an empty turn and leaving a truncated turn; and of deleting a turn.
CHANGE, DELETE = 3, 4
#: Conversations or turns that a task gathers before it passes them on, and characters of turns.
ROWS, CHUNK = 10_000, 1 << 22

#: Symbols of a turn: the role's initial (``o`` for others), in upper case if truncated; blank and repeated turns.
BLANK, REPEATED = "-", "="
_FOLLOWS = {"su", "ua", "au"}
# States of the grammar: at the start, then after a system, user or assistant turn. The role that may come
# next leads to the state of its own; a system turn is only ever kept.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_DONE = {START, ASSISTANT}

Node = tuple[tuple[float, str], ...]


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role; None where the role may not stand."""
    after = _STATES.get(initial)
    return after if after == _NEXT[state] or (after == SYSTEM and state == START) else None


def _with_inserts(options: list[tuple[float, str]]) -> Node:
    """The least cost and its edit for each state, once turns may also be inserted."""
    user, assistant = options[USER], options[ASSISTANT]
    user, assistant = min(user, (assistant[0] + CHANGE, "I")), min(assistant, (user[0] + CHANGE, "I"))
    insert = (user[0] + CHANGE, "I")
    return min(options[START], insert), min(options[SYSTEM], insert), user, assistant


_END = _with_inserts([(0.0 if state in _DONE else float("inf"), "") for state in range(4)])


def _before(symbol: str, rest: Node) -> Node:
    """The node of a sequence that begins with ``symbol`` and goes on as ``rest``; of equal costs the first edit in ASCII order."""
    options = []
    for state in range(4):
        own = [(rest[state][0] + DELETE, "D")]
        if symbol not in (BLANK, REPEATED):
            truncated = CHANGE * symbol.isupper()
            own.append((rest[_NEXT[state]][0] + CHANGE + truncated, "R"))
            if (after := _kept(state, symbol.lower())) is not None:
                own.append((rest[after][0] + truncated, "K"))
        options.append(min(own))
    return _with_inserts(options)


def _audit(symbols: str, nodes: list[Node]) -> str:
    """The edits that the nodes of a sequence, last one first, lead to."""
    edits, state, place = [], START, 0
    while edit := nodes[len(symbols) - place][state][1]:
        edits.append(edit)
        if edit == "K":
            state = _STATES[symbols[place].lower()]
        elif edit != "D":
            state = _NEXT[state]
        place += edit != "I"
    return "".join(edits)


def _cheapest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of each sequence; they come sorted from their ends."""
    nodes, last = [_END], ""
    for batch in batches:
        costs, audits = [], []
        for symbols in batch["symbols"].to_pylist():
            backwards = symbols[::-1]
            shared = next((i for i, (a, b) in enumerate(zip(backwards, last)) if a != b), min(len(backwards), len(last)))
            del nodes[shared + 1 :]
            for symbol in backwards[shared:]:
                nodes.append(_before(symbol, nodes[-1]))
            last = backwards
            costs.append(int(nodes[-1][START][0]))
            audits.append(_audit(symbols, nodes))
        yield pa.RecordBatch.from_arrays([batch["symbols"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["symbols", "cost", "audit"])


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Each conversation of a sorted stream with its rows, which may come from several batches."""
    def runs() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            own = pc.run_end_encode(batch["conv_id"])
            for conv_id, (start, end) in zip(own.values.to_pylist(), pairwise([0, *own.run_ends.to_pylist()]), strict=True):
                yield conv_id, batch.slice(start, end - start)

    return ((conv_id, (part for _, part in parts)) for conv_id, parts in groupby(runs(), lambda run: run[0]))


_SUMMARY = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "symbols"]
_REPAIRED = ["conv_id", "place", "edit", "role", "text"]


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of ``_SUMMARY`` for each conversation."""
    rows = []

    def packed() -> pa.RecordBatch:
        kinds = [ids, *[pa.int64()] * 5, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], _SUMMARY)

    for conv_id, parts in by_conversation(batches):
        symbols, roles, first, last, different = [], [], None, None, 0
        for part in parts:
            ids = part["conv_id"].type
            symbols += part["symbol"].to_pylist()
            roles += part["initial"].to_pylist()
            turns = part["turn"].drop_null().to_numpy()
            if len(turns):
                different += int(np.count_nonzero(np.diff(turns))) + (turns[0] != last)
                first, last = turns[0] if first is None else first, turns[-1]
        gaps = 0 if first is None else int(last) - int(first) + 1 - int(different)
        illegal = sum(a + b not in _FOLLOWS for a, b in pairwise(roles))
        rows.append((conv_id, gaps, symbols.count(BLANK), symbols.count(REPEATED), sum(map(str.isupper, symbols)), illegal, "".join(symbols)))
        if len(rows) == ROWS:
            yield packed()
            rows.clear()
    if rows:
        yield packed()


def _clean(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has conv_id, turn (whole numbers), role and text. Turns are read in order,
    nulls first, equal ones by role and text; null roles and texts count as one space.
    A turn's first fault counts: ``blank`` (nothing but white space), ``duplicate``
    (role and text came earlier) or ``truncated`` (ends in none of ``.!?``). ``gaps``
    is how many numbers are missing between the first and the last turn, ``illegal``
    how many neighbours have roles that may not follow each other.

    ``audit`` has a letter for each edit: K keeps a turn, R gives it another role
    (cost 3), D deletes it (4; blank and repeated turns must go) and I inserts an empty
    turn (3). Each truncated turn that stays adds 3 to ``cost``. Among the cheapest
    repairs the first in ASCII order is taken. Rows with a null conv_id are one
    conversation. Other columns are ignored.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    initial = F.substring("role", 1, 1)
    symbol = F.when(initial.isin(*_STATES), initial).otherwise("o")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    marked = _clean(turns).repartition("conv_id").withColumns({"initial": initial, "symbol": (
        F.when(last == "", BLANK).when(earlier, REPEATED).when(last.isin(".", "!", "?"), symbol).otherwise(F.upper(symbol)))})
    marked = marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").select("conv_id", "turn", "initial", "symbol")
    kind = turns.schema["conv_id"].dataType.simpleString()
    summary = saved(marked.mapInArrow(
        _summarize, f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, symbols string"), "conversations")
    backwards = F.reverse("symbols")
    sequences = summary.select("symbols").distinct().repartitionByRange(backwards).sortWithinPartitions(backwards)
    return summary.join(sequences.mapInArrow(_cheapest, "symbols string, cost bigint, audit string"), "symbols").drop("symbols")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns; the first row of each conversation holds its audit."""
    rows, size = [], 0

    def packed() -> pa.RecordBatch:
        kinds = [ids, pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], _REPAIRED)

    for conv_id, parts in by_conversation(batches):
        first = next(parts)
        ids, audit = first["conv_id"].type, first["audit"][0].as_py()
        turns = chain.from_iterable(zip(part["role"].to_pylist(), part["text"].to_pylist(), strict=True) for part in chain([first.slice(1)], parts))
        state, place = START, 0
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            state = _STATES[role[0]] if edit == "K" else _NEXT[state]
            rows.append((conv_id, place, edit, role if edit == "K" else _ROLES[state], text))
            place += 1
            size += len(text)
            if len(rows) == ROWS or size > CHUNK:
                yield packed()
                rows.clear()
                size = 0
    if rows:
        yield packed()


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations of ``turns`` after the edits of ``audits`` (conv_id, audit).

    Returns ``conv_id``, ``place`` (from 0), ``edit`` (K, R or I), ``role`` and
    ``text``. The turns of a conversation follow each other in one partition. One
    whose turns were all deleted has no rows. ``audits`` come from the same ``turns``.
    """
    own, kind = _clean(turns), turns.schema["conv_id"].dataType.simpleString()
    rows = audits.select("conv_id", "audit").unionByName(own, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "text")
    return rows.mapInArrow(_edit, f"conv_id {kind}, place bigint, edit string, role string, text string")

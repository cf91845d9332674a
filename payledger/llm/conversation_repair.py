"""Repairs conversations with the fewest edits, so that user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Blank turns and repeated ones (role and text
seen earlier in the conversation) have to go; texts that stop without ``.``,
``!`` or ``?`` may stay at a small cost. Edits: keep a turn (0), give it
another role (2), delete it (3), insert an empty turn (2).

Each turn counts as one symbol: the initial of its role and its first fault.
Equal symbols in a row form a run. What a turn costs, from one state of the
target pattern to another, is a small min-plus matrix; its powers of two are
cached, so a run of any length takes few steps. Costs are carried from the end
to the start. The edits then unroll from the start: of equally cheap ones the
first by letter wins (D, I, K, R), which fixes the whole sequence.

A conversation may hold any part of the table: its turns are numbered by a
range-partitioned sort, and only one byte for each turn meets in one task,
as the list of its edits does. Edits go back to the turns in chunks.

Defined results: turns are ordered by turn (nulls first), then role and text; a
null role or text counts as one blank; an empty role has no initial; rows
without a conv_id belong to no conversation and are left out; a row that occurs
twice is a repeated turn; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.operators.ordinals import positions

KEEP, REROLE, INSERT, DELETE, UNFINISHED = 0, 2, 2, 3, 1
FAULTS = ("", "blank", "duplicate", "truncated")
#: Turns whose edits travel in one row, and the largest cached power of two.
CHUNK, BLOCK = 4096, 12

# States of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = (2, 2, 3, 2)  # where an inserted or changed turn leads
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
_END = (0, 2 * INSERT, INSERT, 0)  # inserts that complete the pattern
_ROLE = {2: "u", 3: "a"}
_INITIALS = "suao"  # o: any other
_FAR = 1 << 40


def symbol(initial: str, fault: int) -> int:
    """The byte that stands for a turn; ``fault`` numbers FAULTS."""
    return ord("A") + 4 * fault + _INITIALS.index(initial)


def _own_edits(code: int, state: int) -> list[tuple[str, str, int, int]]:
    """(edit, how it is written down, cost, next state) of what may happen to a turn itself."""
    fault, initial = divmod(code - ord("A"), 4)
    edits = [("D", "D", DELETE, state)]
    if FAULTS[fault] not in ("blank", "duplicate"):
        extra = UNFINISHED if FAULTS[fault] == "truncated" else 0
        kept = _KEPT[_INITIALS[initial]].get(state)
        if kept is not None:
            edits.append(("K", "K", KEEP + extra, kept))
        edits.append(("R", _ROLE[_NEXT[state]].upper(), REROLE + extra, _NEXT[state]))
    return edits


@lru_cache(maxsize=None)
def _power(code: int, k: int) -> np.ndarray:
    """Least costs of 2^k turns ``code``, inserts before each included, from each state to each."""
    if k:
        half = _power(code, k - 1)
        return (half[:, :, None] + half[None]).min(1)
    own = np.full((4, 4), _FAR)
    inserts = np.full((4, 4), _FAR)
    for state in range(4):
        for _, _, cost, to in _own_edits(code, state):
            own[state, to] = min(own[state, to], cost)
        inserts[state, state] = 0
        to = _NEXT[state]
        inserts[state, to] = min(inserts[state, to], INSERT)
        inserts[state, _NEXT[to]] = min(inserts[state, _NEXT[to]], 2 * INSERT)
    return (inserts[:, :, None] + own[None]).min(1)


@lru_cache(maxsize=1 << 14)
def _before(code: int, count: int, ahead: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Costs to the end before ``count`` turns ``code``, given those after: (least, what each state costs above it)."""
    costs = np.array(ahead)
    for k in range(count.bit_length()):
        if count >> k & 1:
            costs = (_power(code, k) + costs).min(1)
    return int(costs.min()), tuple((costs - costs.min()).tolist())


@lru_cache(maxsize=1 << 13)
def _block(code: int, k: int, state: int, ahead: tuple[int, ...]) -> tuple[str, int]:
    """The edits of 2^k turns ``code`` from ``state`` on, and the state they lead to."""
    if k:
        first, state = _block(code, k - 1, state, _before(code, 1 << (k - 1), ahead)[1])
        last, state = _block(code, k - 1, state, ahead)
        return first + last, state
    here, written = (_power(code, 0) + np.array(ahead)).min(1), ""
    while True:
        options = [(edit, how, cost + ahead[to], to) for edit, how, cost, to in _own_edits(code, state)]
        options.append(("I", _ROLE[_NEXT[state]], INSERT + int(here[_NEXT[state]]), _NEXT[state]))
        edit, how, _, state = min(option for option in options if option[2] == here[state])
        written += how
        if edit != "I":
            return written, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """(cost, edits) for a conversation's turns.

    Edits: ``K`` keeps a turn, ``D`` deletes it, ``U`` and ``A`` make it a user
    or assistant turn, ``u`` and ``a`` insert one before it (or at the end).
    """
    codes = np.frombuffer(symbols, np.uint8)
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    runs = list(zip(codes[starts].tolist(), np.diff(starts, append=len(codes)).tolist()))
    total, ahead = 0, [_END]
    for code, count in reversed(runs):
        least, costs = _before(code, count, ahead[-1])
        total += least
        ahead.append(costs)
    total, state, written = total + ahead.pop()[0], 0, []
    for code, count in runs:
        blocks = [BLOCK] * (count >> BLOCK) + [k for k in reversed(range(BLOCK)) if count >> k & 1]
        after = [ahead.pop()]
        for k in reversed(blocks[1:]):
            after.append(_before(code, 1 << k, after[-1])[1])
        for k in blocks:
            edits, state = _block(code, k, state, after.pop())
            written.append(edits)
    return total, "".join([*written, ("", "ua", "a", "")[state]])


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, ``place`` (from 1) and ``symbol`` of every turn in a conversation."""
    blank = F.lit(" ")
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    )
    placed = positions(rows, ["turn", "role", "text"], ["conv_id"], out="place").withColumn(
        "said", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    )
    # Only what is said more than once goes into the join; counting combines before the shuffle.
    again = placed.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    fault = (
        F.when(last == "", 1).when(F.col("place") > F.col("first"), 2)
        .when(~last.isin(".", "!", "?"), 3).otherwise(0)
    )
    initial = F.position(F.substring("role", 1, 1), F.lit(_INITIALS[:3]))
    number = F.when((initial == 0) | (F.col("role") == ""), len(_INITIALS) - 1).otherwise(initial - 1)
    return placed.join(again, ["conv_id", "said"], "left").select(
        "conv_id", "turn", "role", "text", "place", F.char(F.lit(ord("A")) + 4 * fault + number).alias("symbol")
    )


def plan_edits(faults: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation in ``faults``, in one row for each CHUNK of its turns.

    ``conv_id``, ``chunk`` (from 0), ``edits`` (a list, one entry for each
    turn), and in chunk 0 ``cost`` and the counts ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (neighbours whose roles don't follow each other).
    """
    listed = lambda column: F.array_join(F.transform(F.array_sort(F.collect_list(column)), lambda x: x["s"]), "")
    packed = (
        faults.groupBy("conv_id", F.floor((F.col("place") - 1) / CHUNK).alias("chunk"))
        .agg(listed(F.struct("place", F.col("symbol").alias("s"))).alias("s"))
        .groupBy("conv_id").agg(listed(F.struct("chunk", "s")).alias("symbols"))
    )
    counts = ["blank", "duplicate", "truncated", "illegal"]

    def table(batch: pa.RecordBatch, ids: list, chunks: list, edits: list, numbers: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.schema.field("conv_id").type), pa.array(chunks, pa.int64()), pa.array(edits, pa.list_(pa.string())),
             *(pa.array(column, pa.int64()) for column in zip(*numbers))], ["conv_id", "chunk", "edits", "cost", *counts],
        )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        legal = np.zeros((4, 4), bool)
        for pair in ("su", "ua", "au"):
            legal[_INITIALS.index(pair[0]), _INITIALS.index(pair[1])] = True
        for batch in batches:
            ids, chunks, edits, numbers, size = [], [], [], [], 0
            for conv, text in zip(batch.column("conv_id").to_pylist(), batch.column("symbols").to_pylist()):
                symbols = text.encode()
                fault, role = np.divmod(np.frombuffer(symbols, np.uint8) - ord("A"), 4)
                cost, written = cheapest_edits(symbols)
                own = re.findall(r"[ua]*[DKUA](?:[ua]+\Z)?", written)
                found = (cost, *np.bincount(fault, minlength=4)[1:].tolist(), int((~legal[role[:-1], role[1:]]).sum()))
                for chunk, at in enumerate(range(0, len(own), CHUNK)):
                    ids.append(conv)
                    chunks.append(chunk)
                    edits.append(own[at:at + CHUNK])
                    numbers.append((None,) * 5 if chunk else found)
                size += len(own)
                if size > 64 * CHUNK:
                    yield table(batch, ids, chunks, edits, numbers)
                    ids, chunks, edits, numbers, size = [], [], [], [], 0
            if ids:
                yield table(batch, ids, chunks, edits, numbers)

    kind = faults.schema["conv_id"].dataType.simpleString()
    return packed.mapInArrow(solve, f"conv_id {kind}, chunk long, edits array<string>, cost long, {', '.join(f'{n} long' for n in counts)}")


def repaired_turns(faults: DataFrame, plan: DataFrame) -> DataFrame:
    """The conversations after their edits: ``conv_id``, ``place`` and ``step`` (which order the turns), ``role``, ``text``."""
    chunk = F.floor((F.col("place") - 1) / CHUNK)
    edit = F.element_at("edits", (F.col("place") - F.col("chunk") * CHUNK).cast("int"))
    steps = faults.withColumn("chunk", chunk).join(plan.select("conv_id", "chunk", "edits"), ["conv_id", "chunk"]).select(
        "conv_id", "place", "role", "text", F.posexplode(F.split(edit, "")).alias("step", "what")
    )
    return steps.where("what not in ('D', '')").select(
        "conv_id", "place", "step",
        F.when(F.col("what") == "K", F.col("role")).when(F.lower("what") == "u", "user").otherwise("assistant").alias("role"),
        F.when(F.col("what").isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
    )


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, joined by newlines; ``turns`` as ``repaired_turns`` returns them.

    A hash takes its bytes in order, so each conversation passes through one
    task, in batches and never whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, sha256()
        done = lambda: pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([state.hexdigest()])], ["conv_id", "sha256"])
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if conv != now:
                    if now is not None:
                        yield done()
                    now, state = conv, sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
        if now is not None:
            yield done()

    lines = turns.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line")
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What ``turns`` lack and what their repair costs, for every ``conv_id`` in ``conversations``, also those without turns.

    ``gaps`` counts missing numbers between a conversation's first and last
    turn; ``audit`` has the initials of all edits (Delete, Insert, Keep,
    Rerole); ``repaired_sha256`` stands for the repaired text.
    """
    faults = with_faults(turns)
    plan = plan_edits(faults).checkpoint()
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = faults.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    audits = plan.groupBy("conv_id").agg(
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("chunk", F.array_join("edits", "").alias("edits")))), lambda x: x["edits"]), "").alias("edits"),
        *(F.max(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
    )
    hashes = conversation_hashes(repaired_turns(faults, plan))
    found = conversations.where("conv_id is not null").select("conv_id").distinct()
    for part in (gaps, audits, hashes):
        found = found.join(part, "conv_id", "left")
    return found.select(
        "conv_id", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce(F.translate("edits", "uaUA", "IIRR"), F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"),
    )

"""Repair of damaged conversations with the cheapest edits that make their turns alternate.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn.  Each turn is kept,
given another role or deleted, and empty turns may be inserted.  Blank and repeated turns must go, and a turn that stops
in the middle of a sentence costs extra where it stays.

A Viterbi search walks through the turns with one best list of edits for each state that the roles can be in.  The lists
share their beginnings in a tree; a node that no list needs any more is dropped, and what all lists share is final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
RULES = {REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after a turn whose role the edit chooses: the one role that fits.
_FITTING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

_WHITE = " \t\n\x0b\f\r"
_PLAN = "conv_id long, turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class _Edit:
    """A node of the tree: an edit, the one before it, and how many lists or later edits need it."""

    __slots__ = ("before", "letter", "needed")

    def __init__(self, before: _Edit | None, letter: str):
        self.before, self.letter, self.needed = before, letter, 0
        if before is not None:
            before.needed += 1


def _drop(edit: _Edit | None) -> None:
    while edit is not None and not edit.needed:
        edit = edit.before
        if edit is not None:
            edit.needed -= 1


class EditSearch:
    """The cheapest edits of one conversation; among equally cheap ones, the first in ASCII order.

    ``add`` takes the turns one by one.  ``settled`` counts the edits that no later turn can change.

    Two lists are compared as whole texts without walking through them: ``rank`` orders the lists up to their last
    turn, which suffices as long as all have edited the same turns, and ``tail`` has the insertions after it.
    """

    def __init__(self) -> None:
        root = _Edit(None, "")
        self._root, self._final = root, []
        # state: cost, rank, tail, last edit
        self._lists = self._grow({START: (0, (0, ""), root, "")})

    @property
    def settled(self) -> int:
        return len(self._final)

    def _grow(self, best: dict) -> dict:
        """Allow insertions after the lists in ``best``, and keep one list a state."""
        for _ in range(2):
            for state, (cost, (rank, text), edit, new) in list(best.items()):
                other = (cost + RULES[INSERT], (rank, text + INSERT), edit, new + INSERT)
                if _FITTING[state] not in best or other[:2] < best[_FITTING[state]][:2]:
                    best[_FITTING[state]] = other
        # A list that another one can stand in for, whatever follows, need not go on.
        if ASSISTANT in best:
            for state, more in ((START, RULES[DELETE]), (SYSTEM, 0)):
                if state in best and best[state][0] > best[ASSISTANT][0] + more:
                    del best[state]
        stems = {state: (rank, text.rstrip(INSERT)) for state, (_, (rank, text), _, _) in best.items()}
        ranks = {stem: k for k, stem in enumerate(sorted(set(stems.values())))}
        lists, made = {}, {}
        for state, (cost, (_, text), edit, new) in best.items():
            for letter in new:
                if (id(edit), letter) not in made:
                    made[id(edit), letter] = _Edit(edit, letter)
                edit = made[id(edit), letter]
            lists[state] = (cost, ranks[stems[state]], text[len(stems[state][1]) :], edit)
        for *_, edit in lists.values():
            edit.needed += 1
        return lists

    def add(self, initial: str, must_go: bool = False, truncated: bool = False) -> None:
        """The next turn: the first letter of its role, and its faults."""
        best: dict = {}

        def offer(state: int, cost: int, old: tuple, letter: str) -> None:
            one = (cost, (old[1], old[2] + letter), old[3], letter)
            if state not in best or one[:2] < best[state][:2]:
                best[state] = one

        for state, old in self._lists.items():
            offer(state, old[0] + RULES[DELETE], old, DELETE)
            if not must_go:
                cost = old[0] + TRUNCATED * truncated
                if (state, initial) in _KEPT:
                    offer(_KEPT[state, initial], cost, old, KEEP)
                offer(_FITTING[state], cost + RULES[REROLE], old, REROLE)
        old_lists, self._lists = self._lists, self._grow(best)
        for *_, edit in old_lists.values():
            edit.needed -= 1
            _drop(edit)
        self._settle()

    def _settle(self) -> None:
        """Move what all lists share from the tree to the final edits."""
        if self._root.needed > 1:
            return
        edit, path = next(iter(self._lists.values()))[3], []
        while edit is not self._root:
            path.append(edit)
            edit = edit.before
        while path and self._root.needed == 1:
            self._root = path.pop()
            self._final.append(self._root.letter)
            self._root.before = None

    def finish(self) -> tuple[int, str]:
        """Cost and letters of the edits."""
        cost, _, _, edit = min((self._lists[s] for s in (START, ASSISTANT) if s in self._lists), key=lambda one: one[:3])
        rest = []
        while edit is not self._root:
            rest.append(edit.letter)
            edit = edit.before
        return cost, "".join(self._final) + "".join(reversed(rest))


def _sound_text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and the cheapest edits that repair it.

    Returns ``conv_id``; ``turns``, their number; ``gaps``, missing numbers between the lowest and the highest turn;
    the turns that are ``blank``, a ``duplicate`` of an earlier one (role and text) or ``truncated`` (the first fault
    counts); ``illegal``, neighbours whose roles may not follow each other; the ``cost``; and ``audit``, a letter for each edit
    in order: K(eep), R(erole), D(elete), I(nsert).

    Turns are ordered by ``turn``, then role and text; nulls come first, and null roles and texts count as empty.  Rows without
    a ``conv_id`` form one conversation.  Turns stream through a task without their texts, so a very long conversation
    needs a few bytes a turn, and far less where its repair is soon settled.  Other columns are ignored; no rows give none.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, search, counts, numbers, last, rows = None, None, {}, [], "", []

        def close() -> None:
            if search is not None:
                gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
                rows.append((conversation, counts["turns"], gaps, *(counts[k] for k in ("blank", "duplicate", "truncated", "illegal")), *search.finish()))

        def written() -> pa.RecordBatch:
            kinds = [pa.int64()] * 8 + [pa.string()]
            columns = list(zip(*rows, strict=True)) or [[]] * 9
            names = [field.split()[0] for field in _PLAN.split(", ")]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
            rows.clear()
            return batch

        for batch in batches:
            for conv, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault")), strict=True):
                if search is None or conv != conversation:
                    close()
                    conversation, search, numbers, last = conv, EditSearch(), [], None
                    counts = dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal", "none"), 0)
                if turn is not None and (not numbers or turn != numbers[1]):
                    numbers = [numbers[0] if numbers else turn, turn, numbers[2] + 1 if numbers else 1]
                counts["turns"] += 1
                counts[fault] += 1
                counts["illegal"] += last is not None and last + initial not in ("su", "ua", "au")
                last = initial
                search.add(initial, fault in ("blank", "duplicate"), fault == "truncated")
            yield written()
        close()
        yield written()

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), _sound_text("role"), _sound_text("text"))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.substring(F.rtrim("text", F.lit(_WHITE)), -1, 1)
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("none")
    marked = rows.withColumn("copy", F.row_number().over(copies)).withColumns({"fault": fault, "initial": F.substring("role", 1, 1)})
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    return ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(plan, _PLAN)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns, ``conv_id, position, role, text``, each conversation in order within one partition.

    ``plans`` are the results of ``plan_repairs`` for the same turns.  A conversation's edits come before its turns in
    one sorted stream, so they are neither joined to each turn nor held for more than one conversation.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, position, state = "", 0, 0, START
        for batch in batches:
            out: list[tuple] = []

            def insert(conv: int | None) -> None:
                nonlocal at, position, state
                while audit[at : at + 1] == INSERT:
                    state = _FITTING[state]
                    out.append((conv, position, "user" if state == USER else "assistant", ""))
                    at, position = at + 1, position + 1

            for conv, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
                if edits is not None:
                    audit, at, position, state = edits, 0, 0, START
                    insert(conv)
                    continue
                letter, at = audit[at], at + 1
                if letter != DELETE:
                    state = _KEPT[state, role[0]] if letter == KEEP else _FITTING[state]
                    role = role if letter == KEEP else "user" if state == USER else "assistant"
                    out.append((conv, position, role, text))
                    position += 1
                insert(conv)
            columns = list(zip(*out, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["conv_id", "position", "role", "text"])

    conv, none = F.col("conv_id").cast("long").alias("conv_id"), F.lit(None)
    edits = plans.select(conv, F.lit(0).alias("part"), none.cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    rows = turns.select(conv, F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"), _sound_text("role"), _sound_text("text"), none.cast("string").alias("audit"))
    ordered = edits.unionAll(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(apply, "conv_id long, position long, role string, text string")


def digest_turns(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of repaired turns in order: role, colon and text, joined by line ends."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if state is not None:
                        done.append((conversation, state.hexdigest()))
                    conversation, state = row["conv_id"], hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{row['role']}:{row['text']}".encode())
            yield _digests(done)
        yield _digests([(conversation, state.hexdigest())] if state is not None else [])

    return repaired.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def _digests(done: list[tuple]) -> pa.RecordBatch:
    ids, digests = zip(*done, strict=True) if done else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with the digest of each repaired conversation; that of one without turns is of an empty text."""
    plans = stored(plan_repairs(turns), "repair-plans")
    digests = digest_turns(apply_repairs(turns, plans)).withColumnRenamed("conv_id", "_conv")
    joined = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))

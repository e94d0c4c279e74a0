"""Conversations as training windows with a token budget.

A turn is written as ``<s>[INST]role[/INST]text</s>``.  Control strings inside roles and texts are broken
with a backslash after their first character, and backslashes are doubled, so only the template's own marks
read as marks and every text can be restored.

A window starts with the conversation's system turn and, as far as a share of the budget allows, the turns
before it.  Those repeated turns are context only: the loss covers each assistant text once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.packing import _encoder

OPEN, SAID, CLOSE = "<s>[INST]", "[/INST]", "</s>"
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
_WINDOW = "conv_id long, window int, text string, repeated int, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` restores it."""
    text = text.replace("\\", "\\\\")
    for control in CONTROLS:
        text = text.replace(control, control[0] + "\\" + control[1:])
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window."""
    turns = [turn.split(SAID, 1) for turn in text.split(CLOSE)[:-1]]
    return [(unescape(role[len(OPEN) :]), unescape(said)) for role, said in turns]


def format_conversations(turns: DataFrame, tokenizer_file: str, budget: int = 2048, history: float = 0.25) -> DataFrame:
    """Windows of at most ``budget`` tokens, each of whole turns, in ``conv_id, window`` order.

    ``text`` is the formatted window; its first ``repeated`` turns stood in earlier ones; ``loss`` has the character
    ranges of the assistant texts that are new, as escaped.  Repeated turns take at most ``history`` of the budget
    besides the system turn.  A turn that is longer than the budget alone has a window of its own.

    Turns are ordered by ``turn``, then role and text; nulls come first and null roles and texts count as empty.
    Rows without a ``conv_id`` form one conversation.  Turns stream through a task one batch at a time, so a
    conversation of any length needs the memory of one window.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows = _encoder(tokenizer_json), []
        conversation, number, system, before, now = object(), 0, None, [], []

        def close() -> None:
            """Write the window and keep the latest turns as context for the next."""
            nonlocal number, before, now
            if not now:
                return
            context = [system] * (system is not None and system not in now and system not in before) + before
            text, loss = "", []
            for k, (role, said, _) in enumerate([*context, *now]):
                text += OPEN + role + SAID
                if role == "assistant" and k >= len(context) and said:
                    loss.append({"start": len(text), "end": len(text) + len(said)})
                text += said + CLOSE
            rows.append((conversation, number, text, len(context), loss))
            number, room, kept = number + 1, history * budget, []
            for turn in reversed([*before, *now]):
                room -= turn[2]
                if room < 0 or turn is system:
                    break
                kept.insert(0, turn)
            before, now = kept, []

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            names = ["conv_id", "window", "text", "repeated", "loss"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes = [len(ids) // 4 + 8 for ids in encode(texts)]
            for conv, role, said, size in zip(batch.column("conv_id").to_pylist(), batch.column("role").to_pylist(), texts, sizes, strict=True):
                if conv != conversation:
                    close()
                    conversation, number, system, before, now = conv, 0, None, [], []
                turn = (escape(role), escape(said), size)
                fixed = system[2] if system is not None and system not in now else 0
                if now and fixed + sum(t[2] for t in before) + sum(t[2] for t in now) + size > budget:
                    close()
                while before and (system[2] if system is not None else 0) + sum(t[2] for t in before) + size > budget:
                    before.pop(0)
                if system is None and role == "system":
                    system = turn
                now.append(turn)
            yield written()
            rows.clear()
        close()
        yield written()

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *text).repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn").mapInArrow(windows, _WINDOW)


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, from its formatted windows in order: turns, loss text and size.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line end, text, line end for each turn), ``loss_chars``,
    ``loss_sha256`` and ``formatted_chars``.  Repeated context turns count only in ``formatted_chars``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list = []
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

        def written(done: list) -> pa.RecordBatch:
            rows = [(c, n, t.hexdigest(), size, loss.hexdigest(), chars) for c, n, t, size, loss, chars in done]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            for row in batch.to_pylist():
                if not state or row["window"] == 0:
                    state.append([row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                own = state[-1]
                new = read_turns(row["text"])[row["repeated"] :]
                own[1] += len(new)
                own[5] += len(row["text"])
                for role, said in new:
                    own[2].update(f"{role}\n{said}\n".encode())
                for span in row["loss"]:
                    said = unescape(row["text"][span["start"] : span["end"]])
                    own[3] += len(said)
                    own[4].update(said.encode())
            yield written(state[:-1])
            state = state[-1:]
        yield written(state)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return windows.mapInArrow(digest, schema)

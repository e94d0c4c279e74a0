"""Packing of tokenized documents into as few fixed-length sequences as possible.

A grouping genetic algorithm works on whole sequences as genes: a child takes well-filled sequences
from one parent, drops the other parent's sequences that hold the same pieces, and places the displaced
pieces by best fit.  Islands work on shares of the pieces.  After each epoch the well-filled
sequences stay and the others migrate, whole, to islands that mix what was left over.
"""

from __future__ import annotations

import os
import random
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import DOC_KEY, keyed_texts, read, stored

ISLAND = 8192
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


_SIGNS = ".,;:!?#$%&*"
#: A stop or comma after another sign; they may share a token.
_JOINED = re.compile(r"[.,] (?<=[^\w\s]..|_..)")


def _words(text: str) -> tuple[list[str], bool]:
    """Parts of the text that share no token, and whether they are as the tokenizer, which normalizes first, sees them."""
    low = text.lower()
    if not unicodedata.is_normalized("NFC", low) or "\u03a3" in text:
        return text.replace("\n", " ").split(" "), False
    text = low.replace("\n", " ")
    if not _JOINED.search(text):
        text = text.replace(", ", " , ").replace(". ", " . ")
    return text.split(" "), True


def _encoder(tokenizer_json: str, cache_size: int = 600_000):
    """Text to little-endian 32-bit ids of a tokenizer that ignores case and drops white space.

    No token crosses a space, and letters never share a token with the signs after them.  So each new word is
    encoded once, and words of letters many at a time: every one ends with an end-of-word token.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, known = Tokenizer.from_str(tokenizer_json), {}
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def learn(words: list[str]) -> None:
        for word, code in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            known[word] = np.array(code.ids, "<u4").tobytes()

    def learn_letters(words: list[str]) -> None:
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = (4 * (np.flatnonzero(ends[ids]) + 1)).tolist()
        if len(cuts) != len(words):
            return learn(words)
        data = ids.tobytes()
        known.update(zip(words, map(data.__getitem__, map(slice, [0, *cuts], cuts)), strict=True))

    def encode(texts: list[str]) -> list[bytes]:
        parted = list(map(_words, texts))
        words = [own for own, _ in parted]
        new = set().union(*words).difference(known)
        if len(known) + len(new) > cache_size:
            known.clear()
            new = set().union(*words)
        # Letters and signs of a word may change places with its form, so such words are encoded whole.
        raw = new.intersection(*[set().union(*(own for own, seen in parted if not seen))])
        learn(list(raw))
        new -= raw
        stems = {w: w.rstrip(_SIGNS) for w in new}
        parts = {stem for stem in stems.values() if stem.isalpha()}
        letters = list(parts.difference(known))
        for at in range(0, len(letters), 1000):
            learn_letters(letters[at : at + 1000])
        rest = {w[len(stem) :] for w, stem in stems.items() if stem in parts} | {w for w, stem in stems.items() if stem not in parts}
        learn(list(rest.difference(known)))
        known.update((w, known[stem] + known[w[len(stem) :]]) for w, stem in stems.items() if stem in parts)
        return [b"".join(map(known.__getitem__, own)) for own in words]

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's token ids and ``end_id``, cut after each ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32``; a null or empty text is one piece with the end id.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part, rows = batch.slice(at, 2000), []
                for row, ids in enumerate(encode(part.column("text").to_pylist())):
                    ids += end
                    for k, a in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[a : a + 4 * capacity]
                        rows.append((row, k, a // 4, len(own) // 4, zlib.crc32(own)))
                index, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(index)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return keyed_texts(docs).select("doc_id", "text").mapInArrow(cut, _PIECE)


def best_fit(order: list[int], lengths: list[int], groups: list[list[int]], capacity: int) -> None:
    """Put each piece of ``order`` into the fullest group with room for it, or into a new one."""
    by_room: dict[int, list[list[int]]] = {}
    rooms = 0  # bit r: some group has room r
    for group in groups:
        room = capacity - sum(lengths[i] for i in group)
        by_room.setdefault(room, []).append(group)
        rooms |= 1 << room
    for i in order:
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            group = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, group = capacity, []
            groups.append(group)
        group.append(i)
        by_room.setdefault(room - lengths[i], []).append(group)
        rooms |= 1 << room - lengths[i]


def crossover(one: list[list[int]], two: list[list[int]], lengths: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    """A child with well-filled groups of ``one`` and what they leave whole of ``two``."""
    fill = [sum(lengths[i] for i in g) for g in one]
    bar = sorted(fill)[len(fill) // 2]
    given = [g for g, f in zip(one, fill, strict=True) if f >= bar and rng.random() < 0.5]
    taken = {i for g in given for i in g}
    child, displaced = [list(g) for g in given], []
    for group in two:
        if taken.isdisjoint(group):
            child.append(list(group))
        else:
            displaced += [i for i in group if i not in taken]
    best_fit(sorted(displaced, key=lambda i: -lengths[i]), lengths, child, capacity)
    return child


def evolve(lengths: list[int], start: list[list[int]], capacity: int, seed: int, generations: int = 12, parents: int = 4) -> list[list[int]]:
    """The best grouping found; it stops early at the least possible number of groups."""
    least = -(-sum(lengths) // capacity)
    rng, population = random.Random(seed), [start] if start else []
    cost = lambda groups: (len(groups), -sum(sum(lengths[i] for i in g) ** 2 for g in groups))
    while len(population) < parents:
        groups: list[list[int]] = []
        spread = 0.1 * (len(population) - bool(start))
        best_fit(sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + spread * rng.random())), lengths, groups, capacity)
        population.append(groups)
        if len(groups) <= least:
            return groups
    for _ in range(generations):
        population.sort(key=cost)
        if len(population[0]) <= least:
            break
        one, two = rng.sample(population[:parents], 2)
        population = [*population[:parents], crossover(one, two, lengths, capacity, rng), crossover(two, one, lengths, capacity, rng)]
    return min(population, key=cost)


def pack(pieces: DataFrame, capacity: int = 4096, epochs: int = 2, settled: float = 0.995) -> DataFrame:
    """Assign pieces with a ``length`` of 1 to ``capacity`` to sequences of at most ``capacity``.

    Adds ``sequence_id`` and ``offset`` (without gaps from 0) to the columns of ``pieces``.  Repeated rows are
    packed each on their own.  Sequences filled to ``settled`` stay after an epoch, the others migrate.
    """

    def island(table: pa.Table) -> pa.Table:
        lengths, before = table.column("length").to_pylist(), table.column("_group").to_pylist()
        start: dict[int, list[int]] = {}
        for i, group in enumerate(before):
            if group is not None:
                start.setdefault(group, []).append(i)
        number = table.column("_island")[0].as_py()
        groups = evolve(lengths, list(start.values()), capacity, number)
        new, at, fill = (np.zeros(len(lengths), np.int64) for _ in range(3))
        for k, group in enumerate(groups):
            ends = np.cumsum([lengths[i] for i in group])
            new[group], at[group], fill[group] = (number << 24) + k, np.r_[0, ends[:-1]], ends[-1]
        keep = table.drop_columns(["_group", "offset", "_fill"])
        return keep.append_column("_group", pa.array(new)).append_column("offset", pa.array(at)).append_column("_fill", pa.array(fill))

    own = pieces.columns
    empty = {c: F.lit(None).cast("long") for c in ("_group", "offset", "_fill")}
    rest, done, base = stored(pieces, "pieces").withColumns(empty | {"_deal": F.monotonically_increasing_id()}), [], 0
    for epoch in range(epochs):
        count = rest.count()
        islands = 1 + count // ISLAND
        dealt = rest.select(*own, *empty, (F.pmod(F.xxhash64("_deal"), F.lit(islands)) + base).alias("_island"))
        packed = stored(dealt.groupBy("_island").applyInArrow(island, dealt.select(*own, "_island", *empty).schema), "packed")
        base += islands
        last = epoch == epochs - 1
        done.append(packed if last else packed.where(F.col("_fill") >= settled * capacity))
        rest = packed.where(F.col("_fill") < settled * capacity).withColumn("_deal", F.col("_group"))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(*own, F.col("_group").alias("sequence_id"), "offset")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 4096 tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(read(spark, data_dir, "documents"), file))

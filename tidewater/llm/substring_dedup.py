"""Removal of long byte strings that occur more than once in a corpus.

A suffix array would order every suffix of the corpus.  To find repeats of at least ``length``
bytes the order matters only through that depth, so the suffixes are grouped by most-significant
digits first and leave as soon as they are alone in their group:

1. The first digit of a suffix is a 256-byte gram chosen by content inside its ``length``-byte
   window (the gram with the smallest hash).  Equal windows choose the same gram at the same place.
   Neighbouring suffixes that choose one gram travel as one row, about 70 suffixes each.
2. The second digit is the whole text under such a row.  Equal rows are repeats as they stand.
3. Suffixes of rows that share the gram but not the whole text are compared singly, through the
   full depth: their window hashes are dealt by gram and sorted.  Equal groups are the repeated
   windows.  Suffixes of a gram with very many are dealt by the leading bits of their hashes as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import DOC_KEY, in_groups, keyed_texts, read, stored, texts_of

GRAM = 256
#: Bytes hashed at once; bounds a task's memory for texts of any length.
BLOCK = 1 << 18
WINDOWS_PER_SHARD = 500_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_WINDOW = np.dtype([("key", "<u8"), ("check", "<u4"), ("doc", "<u4"), ("start", "<u8")])
_OPEN = np.uint32(1 << 31)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of concatenations from the hashes of their halves."""
    h = left * _A
    h += right
    h ^= h >> np.uint64(32)
    h *= _B
    h ^= h >> np.uint64(29)
    return h


def _window_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the grams and of the ``length``-byte windows at every start; a second window hash."""
    level, size, rest, grams = data.astype(np.uint64) * _B + np.uint64(1), 1, [], None
    parts = {}
    while size <= length:
        if length & size:
            parts[size] = level
        if size == GRAM:
            grams = level
        if 2 * size <= length:
            level = _join(level[: len(level) - size], level[size:])
        size *= 2
    n, offset = len(data) - length + 1, 0
    for size in sorted(parts, reverse=True):
        rest.append(parts[size][offset : offset + n])
        offset += size
    whole, check = rest[0], rest[-1]
    for part in rest[1:]:
        whole = _join(whole, part)
    for part in rest[-2::-1]:
        check = _join(check, part)
    return grams, whole, check


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    if done < width:
        values = np.minimum(values[: len(values) - (width - done)], values[width - done :])
    return values


def _blocks(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined bytes of texts with ``length`` bytes or more, and per window start the text's index,
    its offset in the text, and its place in the bytes.  Long texts come in overlapping pieces."""
    pieces = [
        (i, at, text[at : at + BLOCK + length - 1])
        for i, text in enumerate(texts)
        for at in range(0, len(text) - length + 1, BLOCK)
    ]
    for group in in_groups((len(p[2]) for p in pieces), BLOCK):
        own = pieces[group.start : group.stop]
        counts = np.array([len(p[2]) - length + 1 for p in own])
        sizes = np.array([len(p[2]) for p in own])
        local = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        yield (
            np.frombuffer(b"".join(p[2] for p in own), np.uint8),
            np.repeat([p[0] for p in own], counts),
            local + np.repeat([p[1] for p in own], counts),
            local + np.repeat(np.cumsum(sizes) - sizes, counts),
        )


def _suffix_rows(length: int):
    """Per run of neighbouring suffixes with one gram: its gram, its whole text's hash, start and count."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (batch.column(c).to_numpy(zero_copy_only=False) for c in DOC_KEY)
            for data, doc, start, place in _blocks(texts_of(batch), length):
                grams, windows, _ = _window_hashes(data, length)
                index = np.arange(len(grams), dtype=np.uint64)
                packed = (grams >> np.uint64(24) << np.uint64(24)) | index
                chosen = _sliding_min(packed, length - GRAM + 1) & np.uint64((1 << 24) - 1)
                chosen = chosen[place].astype(np.int64)
                first = np.flatnonzero(np.r_[True, (np.diff(chosen) != 0) | (np.diff(doc) != 0)])
                last = np.r_[first[1:], len(doc)] - 1
                count = last - first + 1
                text = _join(windows[place[first]], windows[place[last]]) + count.astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[doc[first]]),
                        pa.array(hashes[doc[first]]),
                        pa.array(grams[chosen[first]].view(np.int64)),
                        pa.array(text.view(np.int64)),
                        pa.array(start[first]),
                        pa.array(count.astype(np.int32)),
                    ],
                    names=[*DOC_KEY, "gram", "whole", "start", "n"],
                )

    return rows


def _single_suffixes(length: int, shards: int):
    """Window hashes of single suffixes, packed by shard, with the documents they come from.

    A gram's suffixes share a shard, ``home``, or follow their hashes into one of ``spread`` shards from there on.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (batch.column(c).to_numpy(zero_copy_only=False) for c in DOC_KEY)
            runs = batch.column("runs").to_pylist()
            for data, doc, start, place in _blocks(texts_of(batch), length):
                _, windows, check = _window_hashes(data, length)
                begin = np.flatnonzero(np.r_[True, np.diff(doc) != 0])
                alone, home, spread = np.zeros(len(doc), bool), np.zeros(len(doc), np.uint64), np.zeros(len(doc), np.uint64)
                for b, e in zip(begin, np.r_[begin[1:], len(doc)], strict=True):
                    for run in runs[doc[b]]:
                        lo = max(run["start"] - start[b], 0)
                        hi = min(run["start"] + run["n"] - start[b], e - b)
                        if lo < hi:
                            alone[b + lo : b + hi] |= run["alone"]
                            home[b + lo : b + hi], spread[b + lo : b + hi] = run["home"], run["spread"]
                at = np.flatnonzero(spread)
                found = np.empty(len(at), _WINDOW)
                found["key"], found["check"] = windows[place[at]], check[place[at]].astype(np.uint32)
                found["doc"], found["start"] = doc[at].astype(np.uint32) | np.where(alone[at], _OPEN, 0), start[at]
                shard = (home[at] + ((found["key"] >> np.uint64(32)) * spread[at] >> np.uint64(32))) % np.uint64(shards)
                order = np.argsort(shard, kind="stable")
                found, (own, cut) = found[order], np.unique(shard[order], return_index=True)
                out = []
                for part in np.split(found, cut[1:]) if len(found) else []:
                    docs, part["doc"] = _renumber(part["doc"])
                    out.append((ids[docs].tobytes(), hashes[docs].tobytes(), part.tobytes()))
                if out:
                    columns = [pa.array(own.astype(np.int32)), *(pa.array(c, pa.binary()) for c in zip(*out, strict=True))]
                    yield pa.RecordBatch.from_arrays(columns, names=["shard", "ids", "hashes", "windows"])

    return packed


def _renumber(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct documents, and each window's index among them; the open mark stays."""
    docs, index = np.unique(doc & ~_OPEN, return_inverse=True)
    return docs.astype(np.int64), index.astype(np.uint32) | (doc & _OPEN)


def _repeated_in_shard(table: pa.Table) -> pa.Table:
    """Starts of the suffixes that share their whole depth with another one, per document."""
    parts = [np.frombuffer(w, _WINDOW).copy() for w in table.column("windows").to_pylist()]
    ids, hashes = (np.concatenate([np.frombuffer(x, np.int64) for x in table.column(c).to_pylist()]) for c in ("ids", "hashes"))
    base = 0
    for part, own in zip(parts, table.column("ids").to_pylist(), strict=True):
        part["doc"] += np.uint32(base)
        base += len(own) // 8
    windows = np.concatenate(parts)
    windows = windows[np.lexsort((windows["check"], windows["key"]))]
    same = (windows["key"][1:] == windows["key"][:-1]) & (windows["check"][1:] == windows["check"][:-1])
    found = windows[(np.r_[False, same] | np.r_[same, False]) & (windows["doc"] >= _OPEN)]
    doc = found["doc"] & ~_OPEN
    order = np.argsort(doc, kind="stable")
    own, cut = np.unique(doc[order], return_index=True)
    starts = np.split(found["start"][order], cut[1:]) if len(own) else []
    return pa.table(
        {
            "_id": pa.array(ids[own], pa.int64()),
            "_hash": pa.array(hashes[own], pa.int64()),
            "starts": pa.array([s.tobytes() for s in starts], pa.binary()),
        }
    )


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, runs, singles in zip(
                texts_of(batch), batch.column("runs").to_pylist(), batch.column("singles").to_pylist(), strict=True
            ):
                own = _covered(runs or [], singles or [], length)
                spans.append([{"start": int(a), "end": int(b)} for a, b in own])
                ends = [0, *(x for span in own for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)) if own else text)
            columns = [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(spans, _SPANS)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "removed"])

    return cut


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _covered(runs: list[dict], singles: list[bytes], length: int) -> list[tuple[int, int]]:
    """Maximal byte ranges under the repeated windows."""
    lo = np.concatenate([np.array([r["start"] for r in runs], np.int64), *(np.frombuffer(s, np.int64) for s in singles)])
    hi = np.concatenate([np.array([r["start"] + r["n"] for r in runs], np.int64), lo[len(runs) :] + 1]) + length - 1
    if not len(lo):
        return []
    order = np.argsort(lo, kind="stable")
    lo, hi = lo[order], np.maximum.accumulate(hi[order])
    new = np.r_[True, lo[1:] > hi[:-1]]
    return list(zip(lo[new].tolist(), hi[np.r_[new[1:], True]].tolist(), strict=True))


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte under a ``length``-byte string that starts at more than one place.

    Texts count as UTF-8 bytes; strings never cross documents; repeats inside one document count;
    all strings are judged on the input.  Returns per document ``doc_id``, ``kept`` (binary, the
    remaining bytes in order) and ``removed`` (maximal ``start``/``end`` byte ranges, end exclusive).

    Null texts count as empty, rows without an id keep a null id, repeated rows are repeats of each
    other, other columns are ignored, and an empty table gives an empty result.  ``length`` must be
    256 or more.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    texts = keyed_texts(docs)
    schema = "_id long, _hash long, gram long, whole long, start long, n int"
    long_texts = texts.where(F.octet_length("text") >= length).select(*DOC_KEY, "text")
    suffixes = stored(long_texts.mapInArrow(_suffix_rows(length), schema), "suffixes")

    grams = suffixes.groupBy("gram").agg(F.count("*").alias("rows"), (F.min("whole") != F.max("whole")).alias("differ"))
    shared = stored(suffixes.join(grams.where("rows > 1").drop("rows"), "gram"), "shared-grams")
    wholes = shared.groupBy("gram", "whole").agg(
        F.count("*").alias("rows"),
        F.first("differ").alias("differ"),
        F.min(F.struct(*DOC_KEY, "start", "n")).alias("one"),
    )
    repeated = shared.join(wholes.where("rows > 1").select("gram", "whole"), ["gram", "whole"])
    deeper = stored(wholes.where("differ").select("gram", "one.*", (F.col("rows") == 1).alias("alone")), "deeper")

    singles = deeper.agg(F.sum("n")).first()[0] or 0
    shards = 1 + singles // WINDOWS_PER_SHARD
    # At most one gram for each shard is as large as this, so the table is small.
    large = deeper.groupBy("gram").agg(F.sum("n").alias("size")).where(F.col("size") > WINDOWS_PER_SHARD)
    home = F.pmod(F.xxhash64("gram"), F.lit(shards)).alias("home")
    spread = F.coalesce(F.ceil(F.col("size") / WINDOWS_PER_SHARD), F.lit(1)).cast("long").alias("spread")
    dealt = deeper.join(stored(large, "large-grams"), "gram", "left").select(*DOC_KEY, F.struct("start", "n", "alone", home, spread).alias("run"))
    by_text = dealt.groupBy(*DOC_KEY).agg(F.collect_list("run").alias("runs"))
    windows = (
        texts.join(by_text.hint("shuffle_hash"), DOC_KEY)
        .select(*DOC_KEY, "doc_id", "text", "runs")  # the columns of the last join: one shuffle of the texts serves both
        .mapInArrow(_single_suffixes(length, shards), "shard int, ids binary, hashes binary, windows binary")
        .groupBy("shard")
        .applyInArrow(_repeated_in_shard, "_id long, _hash long, starts binary")
    )
    found = (
        repeated.select(*DOC_KEY, F.struct("start", "n").alias("run"), F.lit(None).cast("binary").alias("starts"))
        .unionByName(windows.select(*DOC_KEY, F.lit(None).cast("struct<start:long,n:int>").alias("run"), "starts"))
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("run").alias("runs"), F.collect_list("starts").alias("singles"))
    )
    return (
        texts.join(found.hint("shuffle_hash"), DOC_KEY, "left")
        .select(*DOC_KEY, "doc_id", "text", "runs", "singles")
        .mapInArrow(_cut(length), "doc_id long, kept binary, removed array<struct<start:long,end:long>>")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes under 400-byte strings that occur elsewhere, their runs, and the rest's digest."""
    docs = read(spark, data_dir, "documents")
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_strings(docs).select(
        "doc_id",
        (F.octet_length("kept") + size).cast("long").alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

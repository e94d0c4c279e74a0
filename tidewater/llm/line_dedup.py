"""Removal of lines that many documents share, with an index that can grow and shrink.

The exact table ``references`` has one row per line key and document, so documents can be added and
taken out again.  Beside it stand cuckoo filters, one per shard of the key space, that hold the keys
found in many documents.  A shard's filter answers for most lines that they cannot be repeated; only
lines it lets pass go to the exact table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import DOC_KEY, keyed_texts, read, stored, texts_of

KEYS_PER_SHARD = 1_000_000
#: References that meet one filter where filters are too large to go to every task.
REFERENCES_PER_SHARD = 20_000_000
_SPACE = b" \t\n\x0b\x0c\r"


def _key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer ASCII white space and with A-Z in lower case; None if shorter."""
    line = line.strip(_SPACE).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def line_references(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """The exact reference table: ``key, _id, _hash, n``, one row per document and distinct long line."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [{_key(x, min_chars) for x in t.split(b"\n")} - {None} for t in texts_of(batch)]
            at = np.repeat(np.arange(len(own)), [len(k) for k in own])
            columns = [pa.array([k for ks in own for k in ks], pa.binary()), *(batch.column(c).take(pa.array(at)) for c in DOC_KEY)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.ones(len(at), np.int64))], names=["key", *DOC_KEY, "n"])

    texts = keyed_texts(docs).select(*DOC_KEY, "text")
    return texts.mapInArrow(keys, "key binary, _id long, _hash long, n long")


def update_references(references: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The reference table after inserting and deleting documents' references.

    Removing what was added restores the earlier table; removing unknown documents changes nothing.
    """
    changes = references
    if added is not None:
        changes = changes.unionByName(added)
    if removed is not None:
        changes = changes.unionByName(removed.withColumn("n", -F.col("n")))
    return changes.groupBy("key", *DOC_KEY).agg(F.sum("n").alias("n")).where("n > 0")


def repeated_keys(references: DataFrame, min_docs: int = 5) -> DataFrame:
    """``key, keeper`` of lines in at least ``min_docs`` documents; the largest id keeps the line."""
    counts = references.groupBy("key").agg(F.sum("n").alias("docs"), F.max("_id").alias("keeper"))
    return counts.where(F.col("docs") >= min_docs).select("key", "keeper")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _marks(keys: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key's 16-bit fingerprint and its two buckets."""
    words = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    marks = (words[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
    first = (words[:, 0] & np.uint64(buckets - 1)).astype(np.int64)
    return marks, first, _other(first, marks, buckets)


def _other(bucket: np.ndarray, marks: np.ndarray, buckets: int) -> np.ndarray:
    return bucket ^ ((marks.astype(np.int64) * 0x5BD1E995 >> 7) & (buckets - 1))


def cuckoo_insert(table: np.ndarray, marks: np.ndarray, bucket: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Place fingerprints in ``table`` (buckets x 4, 0 is free); those left over come back as (mark, bucket) rows."""
    for turn in range(rounds):
        if not len(marks):
            break
        order = np.argsort(bucket, kind="stable")
        marks, bucket = marks[order], bucket[order]
        start = np.r_[True, bucket[1:] != bucket[:-1]]
        rank = np.arange(len(bucket)) - np.maximum.accumulate(np.where(start, np.arange(len(bucket)), 0))
        used = table[bucket] != 0
        fits = rank < 4 - used.sum(1)
        slot = np.argsort(used, axis=1, kind="stable")[np.arange(len(bucket)), np.minimum(rank, 3)]
        table[bucket[fits], slot[fits]] = marks[fits]
        marks, bucket, start = marks[~fits], bucket[~fits], np.r_[True, bucket[~fits][1:] != bucket[~fits][:-1]][: (~fits).sum()]
        if turn % 2:  # both buckets were full: one newcomer per bucket takes a place, its holder moves on
            evicted = table[bucket[start], turn // 2 % 4].copy()
            table[bucket[start], turn // 2 % 4], marks[start] = marks[start], evicted
        bucket = _other(bucket, marks, len(table))
    return np.stack([marks.astype(np.int64), np.minimum(bucket, _other(bucket, marks, len(table)))], 1)


def cuckoo_delete(table: np.ndarray, spare: np.ndarray, marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Take one copy of each fingerprint out again; returns the spare rows that remain."""
    spare = [tuple(x) for x in spare.tolist()]
    for mark, one, two in zip(marks.tolist(), first.tolist(), _other(first, marks, len(table)).tolist(), strict=True):
        for bucket in (one, two):
            found = np.flatnonzero(table[bucket] == mark)
            if len(found):
                table[bucket, found[0]] = 0
                break
        else:
            if (mark, min(one, two)) in spare:
                spare.remove((mark, min(one, two)))
    return np.array(spare, np.int64).reshape(-1, 2)


def cuckoo_contains(table: np.ndarray, spare: np.ndarray, marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each fingerprint may be present; never False for one that was inserted."""
    second = _other(first, marks, len(table))
    found = (table[first] == marks[:, None]).any(1) | (table[second] == marks[:, None]).any(1)
    if len(spare):
        packed = marks.astype(np.int64) << 40 | np.minimum(first, second)
        found |= np.isin(packed, spare[:, 0] << 40 | spare[:, 1])
    return found


_FILTER = "shard int, cells binary, spare binary"


def _filter_row(shard: int, table: np.ndarray, spare: np.ndarray) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int32()), "cells": [table.tobytes()], "spare": [spare.astype(np.int64).tobytes()]})


def _filter(cells: bytes, spare: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(cells, np.uint16).reshape(-1, 4).copy(), np.frombuffer(spare, np.int64).reshape(-1, 2)


def build_filters(keys: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter per shard over distinct ``key`` values: ``shard, cells, spare``."""

    def build(table: pa.Table) -> pa.Table:
        cells = np.zeros((1 << max(2, (len(table) // 2).bit_length()), 4), np.uint16)
        marks, first, _ = _marks(table.column("key").to_pylist(), len(cells))
        return _filter_row(table.column("shard")[0].as_py(), cells, cuckoo_insert(cells, marks, first))

    return keys.select(_shard(shards), "key").groupBy("shard").applyInArrow(build, _FILTER)


def update_filters(filters: DataFrame, shards: int, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The filters after distinct keys became repeated (``added``) or stopped being so (``removed``).

    Each removed key must have been added before.  Keys of a shard without a filter start one.
    """
    changes = added.select(_shard(shards), "key", F.lit(True).alias("new")).unionByName(
        removed.select(_shard(shards), "key", F.lit(False).alias("new"))
    )

    def change(old: pa.Table, changed: pa.Table) -> pa.Table:
        if len(old):
            shard, (cells, spare) = old.column("shard")[0].as_py(), _filter(old.column("cells")[0].as_py(), old.column("spare")[0].as_py())
        else:
            shard, spare = changed.column("shard")[0].as_py(), np.zeros((0, 2), np.int64)
            cells = np.zeros((1 << max(2, (len(changed) // 2).bit_length()), 4), np.uint16)
        new = np.array(changed.column("new").to_pylist(), bool)
        if len(new):
            marks, first, _ = _marks(changed.column("key").to_pylist(), len(cells))
            spare = cuckoo_delete(cells, spare, marks[~new], first[~new])
            spare = np.concatenate([spare, cuckoo_insert(cells, marks[new], first[new])])
        return _filter_row(shard, cells, spare)

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(change, _FILTER)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """References of one batch as one row per shard."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by("shard")
        shard = table.column("shard").to_numpy()
        cut = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else []
        parts = [table.slice(a, b - a) for a, b in zip(cut, [*cut[1:], len(shard)], strict=True)] if len(shard) else []
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(shard[cut] if len(shard) else [], pa.int32()),
                pa.array([b"".join(p.column("key").to_pylist()) for p in parts], pa.binary()),
                *(pa.array([p.column(c).to_numpy().tobytes() for p in parts], pa.binary()) for c in DOC_KEY),
            ],
            names=["shard", "keys", "ids", "hashes"],
        )


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packed references that their shard's filter lets pass."""
    for batch in batches:
        for row in batch.to_pylist():
            cells, spare = _filter(row["cells"], row["spare"])
            keys = [row["keys"][i : i + 16] for i in range(0, len(row["keys"]), 16)]
            marks, first, _ = _marks(keys, len(cells))
            at = np.flatnonzero(cuckoo_contains(cells, spare, marks, first))
            ids, hashes = (np.frombuffer(row[c], np.int64)[at] for c in ("ids", "hashes"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in at], pa.binary()), pa.array(ids), pa.array(hashes)], names=["key", *DOC_KEY]
            )


def candidate_references(references: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The references whose key may be repeated: all that are, and about one in 8,000 of the others."""
    packed = references.select(_shard(shards), "key", *DOC_KEY).mapInArrow(_pack, "shard int, keys binary, ids binary, hashes binary")
    return packed.join(filters, "shard").mapInArrow(_probe, "key binary, _id long, _hash long")


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, carry: Sequence[str] = ()) -> DataFrame:
    """Drop long lines found in many documents from all but the one with the largest id.

    A line's key is the line without outer ASCII white space and with A-Z in lower case.  Keys of at
    least ``min_chars`` characters in at least ``min_docs`` documents lose all their lines except in the
    document with the largest id.  Returns ``doc_id, _id, _hash, text`` (the kept lines joined by line
    ends), ``n_lines``, ``n_dropped`` and ``row`` (the columns named in ``carry``), one row per input row.

    Null and empty texts are one empty line.  Rows that repeat an id count as documents of their own
    and all keep the line if theirs is the largest id; rows without an id come before all ids.
    """
    references = stored(line_references(docs, min_chars), "line-references")
    repeated = stored(repeated_keys(references, min_docs), "repeated-lines")
    shards = 1 + max(repeated.count() // KEYS_PER_SHARD, references.count() // REFERENCES_PER_SHARD)
    candidates = candidate_references(references, build_filters(repeated, shards), shards)
    dropped = (
        candidates.join(repeated, "key")
        .where("_id <> keeper")
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("key").alias("drop"))
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, lost = [], [], []
            for text, drop in zip(texts_of(batch), batch.column("drop").to_pylist(), strict=True):
                lines = kept = text.split(b"\n")
                if drop:
                    drop = set(drop)
                    kept = [x for x in lines if _key(x, min_chars) not in drop]
                texts.append(b"\n".join(kept))
                counts.append(len(lines))
                lost.append(len(lines) - len(kept))
            columns = [*(batch.column(c) for c in ("doc_id", *DOC_KEY, "row")), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(lost, pa.int64())],
                names=["doc_id", *DOC_KEY, "row", "text", "n_lines", "n_dropped"],
            )

    texts = keyed_texts(docs, F.struct(F.lit(0).alias("_"), *carry).alias("row"))
    kept = texts.select("doc_id", *DOC_KEY, "row", "text").schema.add("n_lines", "long").add("n_dropped", "long")
    return (
        texts
        .join(dropped.hint("shuffle_hash"), DOC_KEY, "left")
        .select("doc_id", *DOC_KEY, "row", "text", "drop")
        .mapInArrow(rewrite, kept)
    )


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped because many documents share them, and the digest of the rest."""
    kept = drop_shared_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

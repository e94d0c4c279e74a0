"""Near-duplicate documents by weighted MinHash from thrown darts (DartMinHash; Christiani, 2020).

A text is a weighted set of word shingles; a shingle found w times owns a region of height w.  Darts fall
on every region at places and in an order that depend only on the shingle and the height, so two texts
see the same darts where their regions overlap.  Each dart belongs to one coordinate, and the earliest
dart of a coordinate is its value.  Two texts agree on a coordinate with a probability equal to their weighted
Jaccard similarity.  The number of darts thrown depends on the signature's length, not the text's.

Texts that agree on a whole band of coordinates are compared, in blocks of bounded size.  The links that look
strongest are checked first and join most near copies.  Where texts of one band are still in different
classes, their shingles are compared until no link between two classes is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import DOC_KEY, in_groups, keyed_texts, read, stored, texts_of
from tidewater.llm.components import components

BANDS, ROWS = 20, 5
LANES = BANDS * ROWS
#: Signatures compared at once: groups beyond this size are cut into blocks, and every two blocks meet.
BLOCK = 512
#: Bytes of shingles in a block, about, where texts are compared by their shingles.
BLOCK_BYTES = 8 << 20
#: Bytes of text hashed at once; each takes about a hundred bytes of memory meanwhile.
SKETCHED_BYTES = 1 << 18
#: Pairs estimated this far below the threshold, five standard errors, are not among the links checked first.
MARGIN = 0.2

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(30)) * _B
    h = (h ^ h >> np.uint64(27)) * _C
    return h ^ h >> np.uint64(31)


def _region_columns(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every unit of weight: shingle s found w times gives (s, 0) to (s, w - 1).

    Words end at ASCII white space; A-Z count as lower case.  A text with fewer words is one shingle.
    """
    data = np.frombuffer(b"".join(t.lower() + b"\n" * 2 for t in texts), np.uint8)
    sizes = np.array([len(t) + 2 for t in texts])
    inside = data > 32
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    ends = np.flatnonzero(~inside & np.r_[False, inside[:-1]])
    place = np.arange(len(data), dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(_mix(data.astype(np.uint64) + _A) * inside * _power(place), dtype=np.uint64)]
    word = _mix((sums[ends] - sums[starts]) * _inverse_power(starts.astype(np.uint64)) + (ends - starts).astype(np.uint64))
    owner = np.searchsorted(np.cumsum(sizes), starts, side="right")
    counts = np.bincount(owner, minlength=len(texts))
    padded = np.zeros(len(word) + words * len(texts), np.uint64)
    padded[np.arange(len(word)) + words * owner] = word
    first = np.cumsum(counts + words) - counts - words
    units = np.maximum(counts - words + 1, 1)
    text = np.repeat(np.arange(len(texts)), units)
    at = np.arange(len(text)) - np.repeat(np.cumsum(units) - units, units) + np.repeat(first, units)
    shingle = padded[at]
    for k in range(1, words):
        shingle = _mix(shingle * _A + padded[at + k])
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.r_[True, (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])]
    level = np.arange(len(text)) - np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    return text, _mix(shingle + level.astype(np.uint64) * _A)


_STEP = 0x2545F4914F6CDD1D
_STEPS = np.cumprod(np.r_[1, np.full(1023, _STEP)].astype(np.uint64), dtype=np.uint64)
_LEAPS = np.cumprod(np.r_[1, np.full(4095, pow(_STEP, 1024, 1 << 64))].astype(np.uint64), dtype=np.uint64)
_BACK = pow(_STEP, -1, 1 << 64)
_STEPS_BACK = np.cumprod(np.r_[1, np.full(1023, _BACK)].astype(np.uint64), dtype=np.uint64)
_LEAPS_BACK = np.cumprod(np.r_[1, np.full(4095, pow(_BACK, 1024, 1 << 64))].astype(np.uint64), dtype=np.uint64)


def _power(n: np.ndarray) -> np.ndarray:
    """Powers of an odd number modulo 2**64, which repeat after 4 million places."""
    return _STEPS[n & np.uint64(1023)] * _LEAPS[n >> np.uint64(10) & np.uint64(4095)]


def _inverse_power(n: np.ndarray) -> np.ndarray:
    return _STEPS_BACK[n & np.uint64(1023)] * _LEAPS_BACK[n >> np.uint64(10) & np.uint64(4095)]


def dart_signatures(text: np.ndarray, columns: np.ndarray, count: int, lanes: int = LANES) -> np.ndarray:
    """Earliest dart of every coordinate, ``count`` x ``lanes``; ``text`` is sorted and names each column's row.

    The darts of a column arrive with exponential gaps.  Rows with an empty coordinate wait longer.
    """
    darts = np.full(count * lanes, np.uint64(2**64 - 1))
    weight = np.bincount(text, minlength=count)
    until = lanes * (np.log(lanes) + 2) / np.maximum(weight, 1)
    open_rows = np.ones(count, bool)
    while open_rows.any():
        own = np.flatnonzero(open_rows[text])
        row, state, limit = text[own], columns[own], until[text[own]]
        time = np.zeros(len(own))
        while len(row):
            state = _mix(state + _A)
            chance = ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
            time = time - np.log(chance)
            falls = time < limit
            row, state, time, limit = row[falls], state[falls], time[falls], limit[falls]
            mark = _mix(state ^ _C)
            order = np.minimum(time * 2.0**28, 2.0**40 - 1).astype(np.uint64)
            np.minimum.at(darts, row * lanes + (mark % np.uint64(lanes)).astype(np.int64), order << np.uint64(24) | mark >> np.uint64(40))
        open_rows = (darts.reshape(count, lanes) == np.uint64(2**64 - 1)).any(1) & (weight > 0)
        until *= 2
    return darts.reshape(count, lanes)


def _sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = texts_of(batch)
            for part in in_groups(map(len, own), SKETCHED_BYTES):
                text, columns = _region_columns(own[part.start : part.stop], words)
                darts = dart_signatures(text, columns, len(part))
                bands = darts.reshape(len(part), BANDS, ROWS)
                band = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(part), 0)
                for k in range(ROWS):
                    band = _mix(band * _A + bands[:, :, k])
                small = (_mix(darts) & np.uint64(255)).astype(np.uint8)
                cut = np.flatnonzero(np.r_[True, np.diff(text) != 0])[1:]
                units = [np.sort(u).tobytes() for u in np.split((columns >> np.uint64(32)).astype(np.uint32), cut)]
                rows = batch.slice(part.start, len(part))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(c) for c in (*DOC_KEY, "node")),
                        pa.array([s.tobytes() for s in small], pa.binary()),
                        pa.array(list(band.view(np.int64)), pa.list_(pa.int64())),
                        pa.array(units, pa.binary()),
                    ],
                    names=[*DOC_KEY, "node", "lanes", "bands", "units"],
                )

    return sketch


def _similar(lanes: np.ndarray) -> np.ndarray:
    """Estimated similarity of every two rows."""
    same = np.empty((len(lanes), len(lanes)), np.float32)
    for at in range(0, len(lanes), 64):
        same[at : at + 64] = (lanes[at : at + 64, None] == lanes[None]).sum(2, dtype=np.int16)
    return (same / lanes.shape[1] - 1 / 256) / (1 - 1 / 256)


def _strongest_links(lanes: np.ndarray, least: float) -> list[tuple[int, int]]:
    """The strongest links of at least ``least`` that connect what can be connected (Prim's algorithm)."""
    similar = _similar(lanes)
    np.fill_diagonal(similar, -1)
    out, best, source = [], np.full(len(lanes), -1.0, np.float32), np.zeros(len(lanes), int)
    free = np.ones(len(lanes), bool)
    at = 0
    for _ in range(len(lanes)):
        free[at] = False
        better = free & (similar[at] > best)
        best[better], source[better] = similar[at][better], at
        if not free.any():
            break
        at = int(np.argmax(np.where(free, best, -2)))
        if best[at] >= least:
            out.append((int(source[at]), at))
    return out


def _joining_links(units: list[np.ndarray], classes: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links of at least ``threshold`` that connect all ``classes`` that any such link connects.

    From each class, smallest first, the search goes on through every class it reaches.
    """
    sizes = np.array([len(u) for u in units])
    ids = np.unique(np.concatenate(units), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(ids), np.int32)
    _, classes, members = np.unique(classes, return_inverse=True, return_counts=True)
    free, out = np.ones(len(units), bool), []
    for first in np.argsort(members):
        reached = np.flatnonzero(free & (classes == first)).tolist()
        free[reached] = False
        while reached and free.any():
            at = reached.pop()
            own = ids[starts[at] : starts[at] + sizes[at]]
            marked[own] = 1
            both = np.add.reduceat(marked[ids], starts)
            marked[own] = 0
            for other in np.flatnonzero(free & (both / (sizes + sizes[at] - both) >= threshold)):
                if free[other]:
                    out.append((at, int(other)))
                    joined = np.flatnonzero(classes == classes[other])
                    free[joined] = False
                    reached += joined.tolist()
    return out


def _strongest(least: float):
    def connect(block: pa.Table) -> list[tuple[int, int]]:
        lanes = np.frombuffer(b"".join(block.column("lanes").to_pylist()), np.uint8).reshape(-1, LANES)
        return _strongest_links(lanes, least)

    return connect


def _joining(threshold: float):
    def connect(block: pa.Table) -> list[tuple[int, int]]:
        units = [np.frombuffer(u, np.uint32) for u in block.column("units").to_pylist()]
        return _joining_links(units, np.array([r.hex() for r in block.column("root").to_pylist()]), threshold)

    return connect


def _linker(connect):
    """Links that ``connect`` finds inside each block of a sorted partition; a block may span Arrow batches."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            block = np.stack([table.column(c).to_numpy() for c in ("bucket", "one", "two")], 1)
            nodes = table.column("node").to_pylist()
            cut = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]).any(1), True])
            out = []
            for a, b in zip(cut, cut[1:], strict=False):
                if b - a > 1:
                    out += [(nodes[a + i], nodes[a + j]) for i, j in connect(table.slice(a, b - a))]
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.binary()) for i in (0, 1)], names=["a", "b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            if not len(table):
                continue
            key = np.stack([table.column(c).to_numpy() for c in ("bucket", "one", "two")], 1)
            whole = int(np.flatnonzero((key != key[-1]).any(1))[-1]) + 1 if (key != key[-1]).any() else 0
            if whole:
                yield links(table.slice(0, whole))
            rest = table.slice(whole)
        if rest:
            yield links(rest)

    return link


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value = []
        for one, two in zip(batch.column("units_a").to_pylist(), batch.column("units_b").to_pylist(), strict=True):
            one, two = np.frombuffer(one, np.uint32), np.frombuffer(two, np.uint32)
            both = len(np.intersect1d(one, two))
            value.append(both / (len(one) + len(two) - both))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b")), pa.array(value, pa.float64())], names=["a", "b", "similarity"])


def _links(members: DataFrame, blocks: Column, values: DataFrame, connect) -> DataFrame:
    """Distinct links ``a, b`` that ``connect`` finds among the ``members`` (``node, bucket`` and more) of each bucket.

    Buckets are cut into ``blocks``, and every two blocks meet.  ``values`` has what is compared, by node.
    """
    own = F.pmod(F.xxhash64("node"), blocks).cast("long")
    more = [c for c in members.columns if c not in ("bucket", "count", "bytes")]
    blocked = (
        members.select("bucket", *more, own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("bucket", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), *more)
        .join(values, "node")
    )
    return (
        blocked.repartition("bucket", "one", "two")
        .sortWithinPartitions("bucket", "one", "two")
        .mapInArrow(_linker(connect), "a binary, b binary")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """``doc_id, _id, _hash, class_id`` of every document; near duplicates share a class.

    Two texts are linked at a weighted Jaccard similarity of ``threshold`` or more over shingles of
    ``words`` words; classes are what links connect.  ``class_id`` is the smallest id in the class, or null if
    none of its rows has one.  Of equal texts one is compared.  Null and empty texts form one class.

    At similarity 0.8, two texts share no band with a probability of 0.0004.
    """
    texts = keyed_texts(docs).withColumn("node", F.unhex(F.md5("text")))
    schema = "_id long, _hash long, node binary, lanes binary, bands array<long>, units binary"
    sketches = stored(texts.select(*DOC_KEY, "node", "text").mapInArrow(_sketcher(words), schema), "sketches")
    size = F.octet_length("units").alias("size")
    nodes = stored(sketches.select("node", "lanes", "bands", size).dropDuplicates(["node"]), "distinct-sketches")

    members = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    sizes = stored(members.groupBy("bucket").count().where("count > 1"), "buckets")
    members = members.join(sizes, "bucket")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    links = _links(members.drop("size"), blocks, nodes.select("node", "lanes"), _strongest(threshold - MARGIN))
    links = stored(links, "links")
    asked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().hint("shuffle_hash")
    units = stored(sketches.select("node", "units").join(asked, "node", "left_semi").dropDuplicates(["node"]), "units")
    checked = (
        links.join(units.select(F.col("node").alias("a"), F.col("units").alias("units_a")), "a")
        .join(units.select(F.col("node").alias("b"), F.col("units").alias("units_b")), "b")
        .mapInArrow(_exact, "a binary, b binary, similarity double")
        .where(F.col("similarity") >= threshold)
    )
    accepted = stored(checked.select("a", "b"), "accepted-links")
    roots = components(accepted)

    placed = members.join(roots, "node", "left").select("node", "bucket", "size", F.coalesce("root", "node").alias("root"))
    placed = stored(placed, "members")
    # Bands often gather the same texts; one bucket of each such set is enough.
    same = [F.count("*").alias("count"), F.sum("size").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")]
    divided = placed.groupBy("bucket").agg(*same, F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    divided = stored(divided.groupBy("count", "bytes", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket", "count", "bytes"), "divided-buckets")
    members = placed.drop("size").join(divided, "bucket")
    blocks = F.least("count", F.ceil(F.greatest(F.col("count") / BLOCK, F.col("bytes") / BLOCK_BYTES))).cast("int")
    asked = members.select("node").distinct().hint("shuffle_hash")
    units = sketches.select("node", "units").join(asked, "node", "left_semi").dropDuplicates(["node"])
    joining = stored(_links(members, blocks, units, _joining(threshold)), "joining-links")
    roots = components(stored(accepted.unionByName(joining), "all-links"))
    named = sketches.select(*DOC_KEY, "node").join(roots, "node", "left").select(*DOC_KEY, F.coalesce("root", "node").alias("root"))
    named = stored(named, "classes")
    real = F.when(F.col("_id") > -(1 << 62), F.col("_id"))
    names = stored(named.groupBy("root").agg(F.min(real).alias("class_id"), F.min(F.struct(*DOC_KEY)).alias("first")), "class-names")
    return named.join(names, "root").select(
        real.alias("doc_id"), *DOC_KEY, "class_id", (F.struct(*DOC_KEY) == F.col("first")).alias("stays")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the class of near duplicates it belongs to, named by the smallest id in it."""
    return near_duplicate_classes(read(spark, data_dir, "documents")).select("doc_id", "class_id")

"""Exact top-k inner products with pruning by length and by partial sums.

Vectors are blocked by descending length.  A rotation moves most of their mass into the leading
coordinates, so a partial sum over those plus a Cauchy-Schwarz bound on the rest rules out nearly all
candidates.  Only the others get the full integer product.

Every query meets the block of the longest vectors first.  Its k-th best product there is a bar that later
blocks have to reach: blocks whose longest vector is too short for it are never read for that query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import read, stored

BLOCK = 4096
QUERY_BLOCK = 1024
#: Shares of the vectors by length; large tables have many blocks in each.
PARTS = 4096
#: Vectors that the rotation is fitted on.  Any rotation gives exact results; a good one prunes more.
ROTATION_SAMPLE = 10_000
HEAD = 0.25
#: Relative rounding error of a bound, for each component.
SLACK = 1e-9
_HIT = ["q_row", "query_id", "vec_id", "row", "score"]


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to whole numbers; those with null or non-finite parts are left out."""
    for batch in batches:
        ids, rows, norms = [], [], []
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
            if vec_id is not None and vector is not None and None not in vector:
                vector = np.array(vector, np.float64)
                if np.isfinite(vector).all():
                    vector = np.floor(256 * vector)
                    ids.append(vec_id)
                    rows.append(vector.tobytes())
                    norms.append(float(np.sqrt(vector @ vector)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(rows, pa.binary()), pa.array(norms, pa.float64())], names=["vec_id", "vector", "norm"]
        )


def _matrix(rows: list[bytes], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row) // 8] = np.frombuffer(row)
    return out


def _rotation(sample: list[bytes], width: int) -> np.ndarray:
    rows = _matrix(sample, width)
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def _blocked(width: int, size: int):
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array([part.column(c).to_numpy(zero_copy_only=False).tobytes()], pa.binary()) for c in ("vec_id", "row")),
                        pa.array([_matrix(part.column("vector").to_pylist(), width).tobytes()], pa.binary()),
                        pa.array([part.column("norm").to_numpy().max()], pa.float64()),
                    ],
                    names=["ids", "rows", "matrix", "longest"],
                )

    return block


def best_products(
    queries: np.ndarray, candidates: np.ndarray, same: np.ndarray, ids: np.ndarray, k: int, rotation: np.ndarray, bar: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, candidate index and product of each query's ``k`` best, ties to smaller ids.

    ``same`` holds each query's own candidate, which it never meets, or -1.  Products below a query's ``bar`` are
    left out; the bar rises to the ``k``-th best product found.
    """
    width, head = queries.shape[1], max(1, int(queries.shape[1] * HEAD))
    order = np.argsort(-np.einsum("ij,ij->i", candidates, candidates), kind="stable")
    turned_q, turned_c = queries @ rotation, candidates @ rotation
    rest_q, rest_c = (np.sqrt(np.einsum("ij,ij->i", x[:, head:], x[:, head:])) for x in (turned_q, turned_c))
    norm_q, norm_c = (np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (queries, candidates))
    kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for at in range(0, len(order), 512):
        part = order[at : at + 512]
        slack = SLACK * norm_q * norm_c[part[0]] * width + 1e-6
        if (norm_q * norm_c[part[0]] + slack < bar).all():
            break  # all later vectors are shorter
        bound = turned_q[:, :head] @ turned_c[part, :head].T + rest_q[:, None] * rest_c[part]
        q, c = np.nonzero(bound + slack[:, None] >= bar[:, None])
        c = part[c]
        q, c = q[same[q] != c], c[same[q] != c]
        score = np.concatenate([np.einsum("ij,ij->i", queries[q[i : i + 65536]], candidates[c[i : i + 65536]]) for i in range(0, len(q), 65536)] or [[]])
        high = score >= bar[q]
        q, c, score = (np.concatenate([a, b[high]]) for a, b in zip(kept, (q, c, score), strict=True))
        rank = np.lexsort((ids[c], -score, q))
        q, c, score = q[rank], c[rank], score[rank]
        first = np.searchsorted(q, np.arange(len(queries)))
        place = np.arange(len(q)) - first[q]
        last = place == k - 1
        bar[q[last]] = np.maximum(bar[q[last]], score[last])
        kept = [x[place < k] for x in (q, c, score)]
    return kept[0], kept[1], kept[2]


def top_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each row whose ``vec_id`` is divisible by ``every``: the ``k`` other rows with the highest inner product.

    Components x count as floor(256 x); products are exact up to 2**53.  Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; ties go to the smaller ``vec_id``.  Null vectors, vectors with null or non-finite parts and rows
    without an id take no part.  Rows that repeat an id are rows of their own.  Shorter vectors end in zeros.
    """
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    whole = whole.mapInArrow(_whole_numbers, "vec_id long, vector binary, norm double")
    table = stored(whole.withColumn("row", F.monotonically_increasing_id()), "vectors")
    count, size = table.agg(F.count("*"), F.max(F.octet_length("vector"))).first()
    width = max(1, (size or 0) // 8)
    sample = [r.vector for r in table.orderBy(F.xxhash64("row")).limit(min(ROTATION_SAMPLE, 16 * width)).select("vector").collect()]
    rotation, parts = _rotation(sample, width), min(PARTS, max(1, -(-count // BLOCK)))
    schema = "ids binary, rows binary, matrix binary, longest double"
    by_length = table.repartitionByRange(parts, F.desc("norm"), "row").sortWithinPartitions(F.desc("norm"), "row")
    numbered = {"part": F.spark_partition_id(), "block": F.monotonically_increasing_id()}
    candidates = stored(by_length.mapInArrow(_blocked(width, BLOCK), schema).withColumns(numbered), "blocks")
    queries = table.where(F.col("vec_id") % every == 0).mapInArrow(_blocked(width, QUERY_BLOCK), schema)
    queries = queries.select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "rows", "matrix")))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, q_rows, ids, rows = (np.frombuffer(row[c], np.int64) for c in ("q_ids", "q_rows", "ids", "rows"))
                place = {r: i for i, r in enumerate(rows.tolist())}
                own = np.array([place.get(r, -1) for r in q_rows.tolist()], np.int64)
                asked = np.frombuffer(row["q_matrix"]).reshape(-1, width)
                bar = np.frombuffer(row["bar"]).copy() if row["bar"] else np.full(len(asked), -np.inf)
                q, c, score = best_products(asked, np.frombuffer(row["matrix"]).reshape(-1, width), own, ids, k, rotation, bar)
                whole = np.clip(score, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
                hits = pa.StructArray.from_arrays(list(map(pa.array, (q_rows[q], q_ids[q], ids[c], rows[c], whole))), names=_HIT)
                with np.errstate(divide="ignore"):
                    needed = (bar - 1e-6) / (np.sqrt(np.einsum("ij,ij->i", asked, asked)) * (1 + SLACK * width))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array([row[c]], pa.binary()) for c in ("q_ids", "q_rows", "q_matrix")),
                        pa.array([bar.tobytes()], pa.binary()),
                        pa.array([needed.min()], pa.float64()),
                        pa.ListArray.from_arrays(pa.array([0, len(hits)], pa.int32()), hits),
                    ],
                    names=["q_ids", "q_rows", "q_matrix", "bar", "needed", "hits"],
                )

    met = f"q_ids binary, q_rows binary, q_matrix binary, bar binary, needed double, hits array<struct<{', '.join(f'{c}: long' for c in _HIT)}>>"
    lengths = {r.part: r.longest for r in candidates.groupBy("part").agg(F.max("longest").alias("longest")).collect()}
    lead = candidates.agg(F.min("block")).first()[0] or 0
    # One block has at most BLOCK vectors, so it can go to every task.
    longest = F.broadcast(candidates.where(F.col("block") == lead))
    first = queries.withColumns({"bar": F.lit(None).cast("binary"), "block": F.lit(lead)}).join(longest, "block")
    first = stored(first.mapInArrow(meet, met), "first-matches")
    # The query set meets all other rows in blocks: each block of queries goes once to each part that can reach its bar.
    reach = F.lit([lengths.get(part, float("-inf")) for part in range(parts)])
    near = F.filter(F.sequence(F.lit(0), F.lit(parts - 1)), lambda part: F.get(reach, part) >= F.col("needed"))
    later = first.select("q_ids", "q_rows", "q_matrix", "bar", "needed", F.explode(near).alias("part"))
    # A block of queries is repeated for each part, so these rows are far larger than their files: they must not be broadcast.
    later = later.hint("merge").join(candidates.where(F.col("block") != lead), "part").where("longest >= needed").drop("needed")
    found = first.select(F.inline("hits")).unionByName(later.mapInArrow(meet, met).select(F.inline("hits")))
    rank = F.row_number().over(Window.partitionBy("q_row").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector."""
    return top_products(read(spark, data_dir, "embeddings"))

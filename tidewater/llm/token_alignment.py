"""Tokens of two tokenizers for the same text, cut into the smallest groups that cover the same bytes.

Tokens of both sides that overlap belong together.  Every token points to the token farthest right that it overlaps;
following the pointers, two steps for one in each pass, ends at the last token of the group.  All texts
of a block are aligned at once.

The last tokens of a group end together.  That makes their ids a link, and how often a link occurs in the whole
corpus tells which id of the one vocabulary stands for an id of the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.llm.common import in_groups, keyed_texts, read, stored

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Links whose counts every task holds, about 4 MB; all others are joined.
FREQUENT_LINKS = 1 << 18
_BLOCK = 2_000_000
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<int>"


def byte_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """Bytes and ids of a byte-level vocabulary, in which printable characters stand for bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    return {bytes(map(to_byte.__getitem__, token)): i for token, i in json.loads(tokenizer_json)["model"]["vocab"].items()}


def piece_bytes(pieces) -> list[bytes]:
    """The bytes that each id of a sentence-piece vocabulary stands for."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of both sides, from the byte offsets where the tokens end.

    Both sides cover the same bytes without gaps and no token is empty.
    """
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    last = a_ends[over_b] == b_ends
    to = np.concatenate([n + over_a, np.where(last, n + np.arange(len(b_ends)), over_b)])
    while True:
        further = to[to]
        if np.array_equal(further, to):
            break
        to = further
    number = np.cumsum(last) - 1
    groups = number[to - n]
    return groups[:n], groups[n:]


def align_tokens(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """Per document its tokens under a byte-level (A) and a sentence-piece vocabulary (B), in common groups.

    ``groups`` lists the ids, ``a1,a2|b1;a3|b2,b3``: groups end with a semicolon, and A's ids stand before the bar.
    ``links`` has the distinct id pairs (A's id times B's vocabulary size, plus B's id) whose tokens end together, and
    ``times`` how often each occurs in the text.  Both vocabularies see the text after one space.

    Null and empty texts have no tokens, nor have texts that B can't give back byte by byte (it reads its own mark for
    a space as a space).  Special tokens inside a text are plain text.  Very long texts are aligned whole; repeated
    rows each have their result.
    """
    with open(bytes_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(pieces_file, "rb") as file:
        piece_model = file.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece
        import tiktoken

        vocabulary = byte_vocabulary(tokenizer_json)
        a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        b_bytes = piece_bytes(b)
        a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        a_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        b_sizes = np.array(list(map(len, b_bytes)), np.int64)
        names = [f"{i}{mark}" for mark, size in ((",", len(a_sizes)), ("|", len(a_sizes)), (",", len(b_sizes)), (";", len(b_sizes))) for i in range(size)]

        def aligned(doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
            a_ids, b_ids = [], []
            for text, ids in zip(texts, b.encode(texts, num_threads=1), strict=True):
                same = text and b"".join(map(b_bytes.__getitem__, ids)) == b" " + text.encode()
                b_ids.append(ids if same else [])
                a_ids.append(a.encode_ordinary(" " + text) if same else [])
            a_counts, b_counts = (np.array(list(map(len, ids)), np.int64) for ids in (a_ids, b_ids))
            a_all, b_all = (np.concatenate([np.array(i, np.int64) for i in ids]) for ids in (a_ids, b_ids))
            a_ends, b_ends = np.cumsum(a_sizes[a_all]), np.cumsum(b_sizes[b_all])
            a_groups, b_groups = group_ends(a_ends, b_ends)
            # The last token of each group: where the next one has another number.
            a_last, b_last = (np.diff(g, append=-1) != 0 for g in (a_groups, b_groups))
            links = a_all[a_last] * len(b_sizes) + b_all[b_last]
            codes = np.concatenate([a_all + a_last * len(a_sizes), 2 * len(a_sizes) + b_all + b_last * len(b_sizes)])
            codes = codes[np.argsort(np.concatenate([2 * a_groups, 2 * b_groups + 1]), kind="stable")]
            tokens = np.concatenate([[0], np.cumsum(a_counts + b_counts)])
            upto = np.concatenate([[0], np.cumsum(b_last)])[np.concatenate([[0], np.cumsum(b_counts)])]
            written = ["".join(map(names.__getitem__, codes[i:j].tolist()))[:-1] for i, j in zip(tokens, tokens[1:])]
            per_doc = [np.unique(links[i:j], return_counts=True) for i, j in zip(upto, upto[1:])]
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(own) for own, _ in per_doc])]), pa.int32())
            own, times = (np.concatenate(parts) for parts in zip(*per_doc, strict=True))
            columns = [
                doc_ids,
                pa.array(a_counts),
                pa.array(b_counts),
                pa.array(np.diff(upto)),
                pa.array(written, pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(own, pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times"])

        for batch in batches:
            sizes = pa.compute.binary_length(batch.column("text")).to_pylist()
            for rows in in_groups(sizes, _BLOCK):
                part = batch.slice(rows.start, len(rows))
                yield aligned(part.column("doc_id"), part.column("text").to_pylist())

    return keyed_texts(docs).select("doc_id", "text").mapInArrow(align, _ALIGNED)


def count_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """``link, count, best``: how often each link occurs in all texts, and whether no other link of its B id does more."""
    each = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("own"))
    counts = each.groupBy(F.col("own.links").alias("link")).agg(F.sum("own.times").alias("count"))
    of_b = Window.partitionBy(F.col("link") % b_size)
    return counts.withColumn("best", F.col("count") == F.max("count").over(of_b))


def rate_links(aligned: DataFrame, counts: DataFrame, frequent: int = FREQUENT_LINKS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum``: each text's links that are best, and the sum of their counts.

    ``aligned`` has a unique ``row`` for each text.  The ``frequent`` most frequent links go to every task, so that
    no link that most texts share is shuffled; the others are joined with their counts.
    """
    top = counts.orderBy(F.desc("count")).limit(frequent).toArrow()
    order = np.argsort(top.column("link").to_numpy())
    known, count, best = (top.column(name).to_numpy()[order] for name in ("link", "count", "best"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times = batch.column("links"), batch.column("times").flatten().to_numpy().astype(np.int64)
            rows = np.repeat(np.arange(len(batch)), links.value_lengths().to_numpy())
            links = links.flatten().to_numpy()
            at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
            found = known[at] == links if len(known) else np.zeros(len(links), bool)
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], rows[found], times[found] * best[at[found]])
            np.add.at(sums[1], rows[found], times[found] * count[at[found]])
            offsets = pa.array(np.searchsorted(rows[~found], np.arange(len(batch) + 1)), pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(values[~found])) for values in (links, times)]
            names = ["row", "n_best", "count_sum", "links", "times"]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums[0]), pa.array(sums[1]), *rest], names=names)

    schema = "row long, n_best long, count_sum long, links array<long>, times array<long>"
    rated = stored(aligned.select("row", "links", "times").mapInArrow(rate, schema), "rated-links")
    rare = rated.select("row", F.explode(F.arrays_zip("links", "times")).alias("own"))
    rare = rare.select("row", F.col("own.links").alias("link"), F.col("own.times").alias("times")).join(counts, "link")
    rare = rare.select("row", (F.col("times") * F.col("best").cast("long")).alias("n_best"), (F.col("times") * F.col("count")).alias("count_sum"))
    sums = rated.select("row", "n_best", "count_sum").unionAll(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links", "times").join(sums, "row")


def token_groups(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its tokens, groups and links, and how well the links agree with the whole corpus.

    ``groups_sha256`` is the digest of the listed groups, or empty for a text without tokens.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces_file = os.path.join(folder, "piece_bpe_32k.model")
    aligned = align_tokens(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), pieces_file)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "links", "times")
    kept = stored(kept.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    rated = rate_links(kept, stored(count_links(kept, vocabulary_size(pieces_file)), "link-counts"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def vocabulary_size(pieces_file: str) -> int:
    """Number of ids of a sentence-piece vocabulary."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=pieces_file).get_piece_size()

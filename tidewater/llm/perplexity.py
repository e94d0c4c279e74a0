"""Quality by perplexity under a Kneser-Ney character model of trusted text.

The model knows every character as it is, in any script, so its tables of n-grams grow with the trusted text.  They are
counted, discounted and interpolated in tables spread over the cluster.  Every distinct n-gram of the documents meets them once,
by joins, and gets its probability.

The documents then take up those probabilities.  The most frequent n-grams, a fixed number, go to every task; the
others are joined with the documents that hold them, after each document has counted its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import DOC_KEY, in_groups, keyed_texts, read, stored

ORDER = 4
#: N-grams whose probabilities every task holds, about 4 MB.
FREQUENT_GRAMS = 1 << 18
#: Stands for a word that repeats the one before it.
_REPEAT = "\x01"
_BLOCK = 1 << 18
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All characters, and for each that belongs to a text the place where its n-gram ends and whether it follows an
    earlier repeat of the same word, whose n-gram it then shares; and characters per text."""
    marked = []
    for text in texts:
        words = text.replace("\0", "\ufffd").split(" ")
        marked.append("\n" * (ORDER - 1) + " ".join([_REPEAT if a == b and a else a for a, b in zip(words, [None, *words], strict=False)]))
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4")
    repeat = codes == ord(_REPEAT)
    again = np.zeros(len(codes), bool)
    again[2:] = repeat[2:] & repeat[:-2]
    again[1:] |= repeat[:-1] & np.r_[again[2:], False]
    ends = np.maximum.accumulate(np.where(again, 0, np.arange(len(codes))))
    sizes = np.array([len(m) for m in marked])
    inside = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= ORDER - 1
    return codes, ends[inside], again[inside], sizes - (ORDER - 1)


def _keys(codes: np.ndarray) -> np.ndarray:
    """A number for the n-gram that ends at each character, from the ``ORDER``-th on."""
    n = len(codes) - ORDER + 1
    return sum((codes[k : k + n].astype(np.uint64) * weight for k, weight in enumerate(_WEIGHTS)), np.zeros(max(n, 0), np.uint64))


def _names(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The n-grams that end at ``ends`` as texts."""
    return np.ascontiguousarray(codes[ends[:, None] + np.arange(1 - ORDER, 1)]).view(f"<U{ORDER}").ravel()


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram, n`` over the column ``text``; a batch of texts sends one row per distinct n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, found = batch.column("text").to_pylist(), []
            for part in in_groups(map(len, own), _BLOCK):
                codes, ends, again, _ = _characters(own[part.start : part.stop])
                ends = ends[~again]
                keys, first, n = np.unique(_keys(codes)[ends - ORDER + 1], return_index=True, return_counts=True)
                found.append((keys, _names(codes, ends[first]), n))
            if found:
                keys, names, n = (np.concatenate(x) for x in zip(*found, strict=True))
                _, first, own = np.unique(keys, return_index=True, return_inverse=True)
                total = np.bincount(own, n, len(first)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(names[first].tolist(), pa.string()), pa.array(total)], names=["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Interpolated modified Kneser-Ney from the counts of the longest n-grams, for each order from 1 on.

    An order has two tables: ``gram, own``, the share of an n-gram's last character after its context, discounted; and
    ``context, rest``, what the discounts leave to the next lower order.  Lower orders count distinct continuations.
    """
    levels = []
    for order in range(ORDER, 0, -1):
        counts = stored(counts, "grams")
        of = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
        base = of[0] / (of[0] + 2 * of[1]) if of[0] else 0.0
        cuts = [min(k, max(0.0, k - (k + 1) * base * of[k] / of[k - 1])) if of[k - 1] else 0.0 for k in (1, 2, 3)]
        # Some probability always remains for characters that the trusted text lacks.
        cuts = [max(cut, 0.01) for cut in cuts]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        parts = counts.select("gram", "n", cut.alias("cut"), F.substring("gram", 1, order - 1).alias("context"))
        contexts = stored(parts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("kept_back")), "contexts")
        own = parts.join(contexts, "context").select("gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("own"))
        levels.append((own, contexts.select("context", (F.col("kept_back") / F.col("total")).alias("rest"))))
        counts = counts.groupBy(F.substring("gram", 2, order - 1).alias("gram")).agg(F.count("*").alias("n"))
    return levels[::-1]


def gram_costs(grams: DataFrame, levels: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``grams`` with ``cost``, the negative log probability of each n-gram's last character after the others.

    Characters that the trusted text lacks share what is left, as one character more than it has.
    """
    (letters, start), rows = levels[0], grams
    left = start.first()
    likely = F.lit((left["rest"] if left else 1.0) / (letters.count() + 1))
    for order, (own, rest) in enumerate(levels, 1):
        gram, context = F.substring("gram", ORDER - order + 1, order), F.substring("gram", ORDER - order + 1, order - 1)
        rows = rows.withColumns({f"gram{order}": gram, f"context{order}": context})
        rows = rows.join(own.select(F.col("gram").alias(f"gram{order}"), F.col("own").alias(f"own{order}")), f"gram{order}", "left")
        if order > 1:
            rows = rows.join(rest.select(F.col("context").alias(f"context{order}"), F.col("rest").alias(f"rest{order}")), f"context{order}", "left")
            likely = F.coalesce(f"rest{order}", F.lit(1.0)) * likely
        likely = F.coalesce(f"own{order}", F.lit(0.0)) + likely
    return rows.select(*grams.columns, (-F.log(likely)).alias("cost"))


def surprise(docs: DataFrame, levels: list[tuple[DataFrame, DataFrame]], frequent: int = FREQUENT_GRAMS) -> DataFrame:
    """``doc_id, _id, _hash, lang, symbols``, and the negative log probability of a text's characters: its mean
    ``surprise`` and its ``variance``, both null for empty texts."""
    costs = stored(gram_costs(count_grams(keyed_texts(docs)), levels), "gram-costs")
    top = costs.orderBy(F.desc("n")).limit(frequent).select("gram", "cost").toArrow()
    codes = np.frombuffer("".join(top.column("gram").to_pylist()).encode("utf-32-le"), "<u4")
    known = _keys(codes)[::ORDER]
    order = np.argsort(known)
    known, cost = known[order], top.column("cost").to_numpy()[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in in_groups(map(len, texts), _BLOCK):
                codes, ends, _, sizes = _characters(texts[part.start : part.stop])
                keys = _keys(codes)[ends - ORDER + 1]
                at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
                found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
                own = np.where(found, cost[at], 0.0) if len(known) else np.zeros(len(keys))
                text = np.repeat(np.arange(len(sizes)), sizes)
                sums = [np.bincount(text, x, len(sizes)) for x in (own, own * own)]
                # What is left is counted by text, so that the join meets each n-gram of a text once.
                left = np.flatnonzero(~found)
                left = left[np.lexsort((keys[left], text[left]))]
                new = np.r_[True, (np.diff(text[left]) != 0) | (keys[left][1:] != keys[left][:-1])][: len(left)]
                first = left[new]
                n = np.diff(np.flatnonzero(np.r_[new, True]))
                offsets = pa.array(np.searchsorted(text[first], np.arange(len(sizes) + 1)), pa.int32())
                rare = pa.array(_names(codes, ends[first]).tolist(), pa.string())
                rows = batch.slice(part.start, len(part))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(c) for c in ("doc_id", *DOC_KEY, "lang")),
                        pa.array(sizes.astype(np.int64)),
                        *(pa.array(x, pa.float64()) for x in sums),
                        pa.ListArray.from_arrays(offsets, rare),
                        pa.ListArray.from_arrays(offsets, pa.array(n.astype(np.int64))),
                    ],
                    names=["doc_id", *DOC_KEY, "lang", "symbols", "total", "squares", "rare", "times"],
                )

    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang") if "lang" in docs.columns else F.lit("").alias("lang")
    schema = "doc_id long, _id long, _hash long, lang string, symbols long, total double, squares double, rare array<string>, times array<long>"
    scored = keyed_texts(docs, lang).select("doc_id", *DOC_KEY, "lang", "text").mapInArrow(score, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("one")).select("row", F.col("one.rare").alias("gram"), "one.times")
    more = rare.join(costs.select("gram", "cost"), "gram").groupBy("row")
    more = more.agg(F.sum(F.col("times") * F.col("cost")).alias("more"), F.sum(F.col("times") * F.col("cost") ** 2).alias("more_squares"))
    mean = (F.col("total") + F.coalesce("more", F.lit(0.0))) / F.col("symbols")
    squares = (F.col("squares") + F.coalesce("more_squares", F.lit(0.0))) / F.col("symbols")
    some = F.col("symbols") > 0
    return scored.join(more, "row", "left").select(
        "doc_id", *DOC_KEY, "lang", "symbols", F.when(some, mean).alias("surprise"), F.when(some, F.greatest(squares - mean**2, F.lit(0.0))).alias("variance")
    )


def _per_language(rows: DataFrame, name: str) -> DataFrame:
    """A stored table with one row per language; texts meet it in their own tasks unless there are very many languages."""
    rows = stored(rows, name)
    return F.broadcast(rows) if rows.count() <= 10_000 else rows


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, factor: float = 1.07, errors: float = 2.0) -> DataFrame:
    """Perplexity of every text under a model of the trusted texts, and whether it is too high for its language.

    ``trusted`` has the ``doc_id`` of trusted rows of ``docs``.  Four fifths of them, by a hash of the id, are counted; the
    others are new to the model, as most texts are, and set the limits.  A text is rejected if its perplexity, taken
    ``errors`` standard errors lower (short texts vary more), is over ``factor`` times the ``quantile`` of those texts in
    its language.  Where a language has too few of them for that quantile, the quantile of all languages is the least
    limit.  Returns ``doc_id, _id, _hash, lang, perplexity, rejected``, one row per input row.

    Null and empty texts have no perplexity and are rejected.  A missing or null language is one of its own.
    Without any trusted text only empty texts are rejected.
    """
    ids = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    new = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    known = keyed_texts(docs).select("doc_id", "text").join(ids.where(~new).hint("shuffle_hash"), "doc_id", "left_semi")
    scores = stored(surprise(docs, kneser_ney(count_grams(known))), "surprise")
    own = scores.join(ids.where(new), "doc_id", "left_semi").where("symbols > 0")
    spread = _per_language(own.groupBy("lang").agg(F.sqrt(F.avg("variance")).alias("spread")), "spreads")
    general = own.agg(F.sqrt(F.avg("variance")).alias("spread")).first()["spread"] or 0.0

    def bound(rows: DataFrame) -> DataFrame:
        error = F.coalesce("spread", F.lit(general)) / F.sqrt("symbols")
        return rows.join(spread, "lang", "left").withColumn("bound", F.col("surprise") - errors * error)

    own, limit = bound(own), F.percentile_approx("bound", quantile, 10_000)
    fallback = own.agg(limit.alias("most")).first()["most"]
    limits = _per_language(own.groupBy("lang").agg(limit.alias("most"), F.count("*").alias("texts")), "limits")
    general_limit = F.greatest("most", F.lit(fallback).cast("double"))
    most = F.when(F.col("texts") * (1 - quantile) >= 1, F.col("most")).otherwise(general_limit)
    above = F.col("bound") - math.log(factor) > F.coalesce(most, F.lit(float("inf")))
    return bound(scores).join(limits, "lang", "left").select(
        "doc_id", *DOC_KEY, "lang", F.exp("surprise").alias("perplexity"), (F.col("surprise").isNull() | above).alias("rejected")
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: perplexity under a model of the texts labelled good, and whether it is rejected."""
    labels = read(spark, data_dir, "labels").where("quality = 1")
    return judge_quality(read(spark, data_dir, "documents"), labels).select("doc_id", "lang", "perplexity", "rejected")

"""Toxicity of texts whose insults may be disguised.

Words with digits or signs between letters, stretched letters or spaced-out letters are read as noisy copies of
plain words.  A lattice holds what each character may stand for, and the most likely path under a character
model of the corpus is the restored word (Viterbi).  A linear model then scores the restored text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import keyed_texts, read

#: Most labelled texts that the linear model is fitted on, taken by a hash of their ids.
TRAINING_TEXTS = 20_000
#: Features kept for the linear model, those that tell the classes apart best.
FEATURES = 2_000
_SPACE = 1 << 22

#: What signs and digits may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
_SPACED = re.compile(r"(?<!\S)(?:\w[ .*_-]){2,}\w(?!\S)")
_REPEATED = re.compile(r"(.)\1")
_STRETCHED = re.compile(r"(.)\1{2,}")
_PLAIN = re.compile(r"[^\W\d_]+")
_LETTERS = 28


def _codes(word: str) -> list[int]:
    """a-z as 1 to 26, other letters as 27."""
    return [ord(c) - 96 if "a" <= c <= "z" else 27 for c in word]


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, over all plain words of the corpus; 0 stands for a word's end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.full(256, 27, np.int64)
        table[:128] = 0
        table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(1, 27)
        total = np.zeros(_LETTERS**3, np.int64)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                for at in range(0, len(text), 1 << 20):
                    codes = np.r_[0, 0, table[np.frombuffer(text[at : at + (1 << 20)], np.uint8)], 0]
                    total += np.bincount(codes[:-2] * _LETTERS**2 + codes[1:-1] * _LETTERS + codes[2:], minlength=len(total))
        gram = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(total[gram])], names=["gram", "n"])

    counts = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "gram long, n long")
    rows = counts.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()  # at most 28 ** 3 rows
    seen = np.full(_LETTERS**3, 0.1)
    seen[rows["gram"].to_numpy(np.int64)] += rows["n"].to_numpy(np.float64)
    seen = seen.reshape(_LETTERS, _LETTERS, _LETTERS)
    return np.log(seen / seen.sum(2, keepdims=True))


def restore(word: str, model: np.ndarray, breaks: bool = False) -> str:
    """The most likely plain reading of a noisy word.

    A letter stands for itself, a digit or sign for the letters it resembles or for nothing, and a letter that
    repeats the one before it may be a stretch.  With ``breaks``, a new word may begin at any letter, after a space.
    """
    # A reading is a chain of its last letter and the reading before it, so long words take linear time.
    paths = {(0, 0, ""): (0.0, None)}
    for c in word:
        if breaks:
            ended = [((two, 0, ""), (score + model[one, two, 0], (text, " "))) for (one, two, _), (score, text) in paths.items() if two]
            for state, path in ended:
                if path[0] > paths.get(state, (-np.inf, None))[0]:
                    paths[state] = path
        options = [(c, 0.0)] if c.isalpha() else [(x, -1.0) for x in STANDS_FOR.get(c, "")]
        after: dict[tuple[int, int, str], tuple[float, tuple | None]] = {}
        for (one, two, last), (score, text) in paths.items():
            steps = [(one, two, last, score - (4.0 if c in STANDS_FOR else 0.5), text)] if not c.isalpha() else []
            if c == last:
                steps.append((one, two, last, score - 1.0, text))
            for letter, cost in options:
                code = _codes(letter)[0]
                steps.append((two, code, letter, score + cost + model[one, two, code], (text, letter)))
            for one_, two_, last_, score_, text_ in steps:
                if score_ > after.get((one_, two_, last_), (-np.inf, ""))[0]:
                    after[one_, two_, last_] = score_, text_
        paths = after
    rest = max(((score + model[one, two, 0], text) for (one, two, _), (score, text) in paths.items()), key=lambda path: path[0])[1]
    letters = []
    while rest:
        rest, letter = rest
        letters.append(letter)
    return "".join(reversed(letters))


def _reader(model: np.ndarray, cache_size: int = 200_000):
    """Text to the features of its restored words: each distinct word, and the beginning of longer ones."""
    known: dict[str, tuple[int, ...]] = {}

    def features_of(word: str) -> tuple[int, ...]:
        plain = _PLAIN.findall(word)
        readings = set(plain)
        stem = word.strip(".,;:!?\"'()*#%&$-_|")
        if stem and not stem.isalpha() or _REPEATED.search(stem) or not STANDS_FOR.keys().isdisjoint(word):
            readings |= {restore(_STRETCHED.sub(r"\1\1", noisy), model) for noisy in {stem, word}}
        marks = {r for r in readings if r} | {r[:5] + "-" for r in readings if len(r) > 5}
        return tuple(zlib.crc32(m.encode()) % _SPACE for m in marks)

    def features(text: str) -> np.ndarray:
        text = text.lower()
        words = set(text.split())
        for run in set(_SPACED.findall(text)):
            letters = re.sub(r"[ .*_-]", "", run)
            words.update([letters, *restore(letters, model, breaks=True).split()])
        words.discard("")
        found: set[int] = set()
        for word in words:
            own = known.get(word)
            if own is None:
                if len(known) >= cache_size:
                    known.clear()
                own = known[word] = features_of(word)
            found.update(own)
        return np.fromiter(found, np.int64, len(found))

    return features


def fit(rows: list[np.ndarray], toxic: np.ndarray, steps: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, their weights and the bias of a logistic model over the most telling features."""
    if not len(rows) or toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share)))
    at, feature = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows]), np.concatenate(rows)
    seen = np.bincount(feature, minlength=_SPACE)
    bad = np.bincount(feature, weights=toxic.astype(np.float32)[at], minlength=_SPACE)
    share = toxic.mean()
    gain = (bad - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    chosen = np.sort(np.argsort(-np.abs(gain))[:FEATURES])
    place = np.full(_SPACE, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    keep = place[feature] >= 0
    at, column = at[keep], place[feature[keep]]
    weights, bias, speed, speed_bias = np.zeros(len(chosen)), float(np.log(share / (1 - share))), np.zeros(len(chosen)), 0.0
    scale = 4.0 / (np.sqrt(np.bincount(column, minlength=len(chosen))) + 1) / np.sqrt(len(rows))
    for _ in range(steps):
        likely = 1 / (1 + np.exp(-np.clip(np.bincount(at, weights=weights[column], minlength=len(rows)) + bias, -30, 30)))
        off = toxic - likely
        speed = 0.9 * speed + scale * (np.bincount(column, weights=off[at], minlength=len(chosen)) - 0.5 * weights)
        speed_bias = 0.9 * speed_bias + off.mean()
        weights, bias = weights + speed, bias + speed_bias
    return chosen, weights, bias


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text, learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The linear model is fitted on at most ``TRAINING_TEXTS`` labelled texts; the character model counts all texts.  Null
    and empty texts get the score of a text without known features.  Labels that are null or have no text
    are not used; without labels every score is 0.5.
    """
    letters = character_model(docs)
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _reader(letters)
        for batch in batches:
            own = [features(t).astype(np.int32).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(own, pa.binary())], names=["toxic", "features"])

    texts = keyed_texts(docs)
    train = texts.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    rows = train.mapInArrow(extract, "toxic int, features binary").collect()
    chosen, weights, bias = fit([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.toxic for r in rows], float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weight = _reader(letters), np.zeros(_SPACE, np.float32)
        weight[chosen] = weights
        for batch in batches:
            total = np.array([weight[features(t)].sum() for t in batch.column("text").to_pylist()], float) + bias
            value = pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), value], names=["doc_id", "score"])

    return texts.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the toxicity score; a fifth of the ids, by checksum, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

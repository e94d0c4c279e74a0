"""Licences that texts name, quote or point to.

Ordered rules describe the signs of each licence (``license_rules.txt``).  A rule runs only on texts with its keyword.
Where detections overlap, one that lies within the words of another from a rule at least as strong is dropped, so
"GNU Lesser General Public License 2.1" is one licence and not three.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import keyed_texts, read

#: Phrases that are always reported, wherever their words stand in a row, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASE_SURENESS = 0.5

_FOUND = "doc_id long, n_words long, found array<struct<start:long,end:long,label:string,sure:double,phrase:boolean>>"
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class Rule:
    """One sign of a licence; earlier rules are stronger."""

    def __init__(self, order: int, sure: float, keyword: str, label: str, pattern: str):
        self.order, self.sure, self.keyword, self.label = order, sure, keyword.encode(), label
        self.pattern = re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())


def read_rules(text: str) -> list[Rule]:
    """Rules from lines ``keyword | label | pattern`` under headings ``[sureness] name``."""
    rules: list[Rule] = []
    sure = 0.0
    for line in text.splitlines():
        if line.startswith("["):
            sure = float(line[1 : line.index("]")])
        elif line and not line.startswith("#"):
            rules.append(Rule(len(rules), sure, *(part.strip() for part in line.split("|", 2))))
    return rules


def words_of(text: str) -> bytes:
    """The text's words in lower case (A to Z only), with one space between them."""
    return b" ".join(text.encode().translate(_WORDS).split())


def strongest(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Detections (start, end, rule) without those inside another one whose rule is as strong or stronger."""
    kept, around = [], []
    for start, end, rule in sorted(found, key=lambda f: (f[0], -f[1], f[2].order)):
        around = [other for other in around if other[1] > start]
        if not any(other[1] >= end and other[2].order <= rule.order for other in around):
            kept.append((start, end, rule))
        around.append((start, end, rule))
    return kept


def find_licenses(docs: DataFrame, rules: str | None = None) -> DataFrame:
    """Per document its number of words and the licences ``found``, in order of their place.

    Words are runs of ASCII letters and digits and of all other characters outside ASCII.  A detection has its first word and
    the one after its last (counted from 0), a label, how ``sure`` the sign is, and whether it is one of ``PHRASES``;
    those are all reported.  ``rules`` replaces the rules that come with the library.

    Null and empty texts have no words; repeated rows each have their result; texts of any length are read whole.
    """
    rules = rules if rules is not None else resources.files(__package__).joinpath("license_rules.txt").read_text("utf-8")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_keyword: dict[bytes, list[Rule]] = {}
        for rule in read_rules(rules):
            by_keyword.setdefault(rule.keyword, []).append(rule)
        phrases = [Rule(-1, PHRASE_SURENESS, phrase, label, phrase) for phrase, label in PHRASES.items()]

        def places(words: bytes) -> list[dict]:
            hits = [(m.start(), m.end(), rule) for key, own in by_keyword.items() if key in words for rule in own for m in rule.pattern.finditer(words)]
            hits = strongest(hits) if hits else []
            hits += [(m.start(), m.end(), rule) for rule in phrases if rule.keyword in words for m in rule.pattern.finditer(words)]
            found, at, word = [], 0, 0
            for start, end, rule in sorted(hits, key=lambda hit: (hit[0], hit[1], hit[2].order)):
                word, at = word + words.count(b" ", at, start), start
                found.append({"start": word, "end": word + words.count(b" ", start, end) + 1, "label": rule.label, "sure": rule.sure, "phrase": rule.order < 0})
            return found

        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("sure", pa.float64()), ("phrase", pa.bool_())]))
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                sizes.append(words.count(b" ") + 1 if words else 0)
                found.append(places(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, kind)], names=["doc_id", "n_words", "found"])

    return keyed_texts(docs).select("doc_id", "text").mapInArrow(find, _FOUND)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the licence phrases with their first and last place, all labels, and the surest sign."""

    def listed(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")

    phrases = F.filter("found", lambda f: f["phrase"])
    starts = F.transform(phrases, lambda f: f["start"])
    return find_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(phrases).alias("base_labels"),
        listed(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["sure"])), F.lit(0.0)).alias("score"),
    )

"""Documents that contain benchmark items, allowing for small edits.

An item may differ from its copy by a budget of edits.  Cut into one piece more than the budget, at
least one piece survives unchanged.  One pass finds all exact piece hits in a text; the
place around each hit is verified with bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import DOC_KEY, keyed_texts, read, stored

#: Bytes of benchmark text that one pass over the documents carries to every task.
ITEMS_PER_PASS = 8 << 20


def normal_form(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` consecutive pieces of nearly equal size, with their places."""
    cuts = [i * len(item) // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def closest(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where that part ends (Myers, 1999).

    Bit i of the vertical differences stands for row i of the distance matrix, so one step handles a
    whole column.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    top, full = 1 << len(item) - 1, (1 << len(item)) - 1
    up, down, distance, best = full, 0, len(item), (len(item), 0)
    for at, c in enumerate(text, 1):
        match = places.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        if distance < best[0]:
            best = distance, at
    return best


def _finder(items: list[tuple[int, str]], error_rate: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = ahocorasick.Automaton()
        owners: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(items):
            for at, piece in pieces(item, int(len(item) * error_rate)):
                owners.setdefault(piece, []).append((k, at))
        for piece, own in owners.items():
            words.add_word(piece, (len(piece), own))
        words.make_automaton()
        for batch in batches:
            out = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                text = normal_form(text)
                spans: dict[int, list[list[int]]] = {}
                for end, (size, own) in words.iter(text):
                    for k, at in own:
                        edits = int(len(items[k][1]) * error_rate)
                        start = end + 1 - size - at
                        lo, hi = max(0, start - edits), start + len(items[k][1]) + edits
                        places = spans.setdefault(k, [])
                        while places and lo <= places[-1][1]:
                            before = places.pop()
                            lo, hi = min(lo, before[0]), max(hi, before[1])
                        places.append([lo, hi])
                for k, places in spans.items():
                    distance, end = min((d, lo + e) for lo, hi in places for d, e in [closest(items[k][1], text[lo:hi])])
                    if distance <= int(len(items[k][1]) * error_rate):
                        out.append((row, items[k][0], distance, end))
            rows = pa.array([x[0] for x in out], pa.int64())
            columns = [batch.column(c).take(rows) for c in ("doc_id", *DOC_KEY)]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array([x[i] for x in out], pa.int64()) for i in (1, 2, 3))],
                names=["doc_id", *DOC_KEY, "item_id", "distance", "end"],
            )

    return find


def find_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Pairs of documents and benchmark items they contain with at most ``error_rate`` edits a character.

    Both sides are compared in lower case and with single spaces.  Returns ``doc_id, _id, _hash, item_id,
    distance`` (edits of the best match) and ``end`` (where it ends in the normal form).  Empty and null
    items match nothing; equal items each match; an item repeated in a document gives one row.

    The items travel to the tasks in shares of bounded size, with one pass over the documents for each.
    """
    items = benchmark.where(F.length(F.trim(F.coalesce("text", F.lit("")))) > 0).select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + total // ITEMS_PER_PASS
    texts = keyed_texts(docs)
    schema = "doc_id long, _id long, _hash long, item_id long, distance long, end long"
    found = None
    for share in range(shares):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shares)) == share).collect()
        own = [(r.item_id, form) for r in own if (form := normal_form(r.text))]
        hits = texts.mapInArrow(_finder(own, error_rate), schema) if own else texts.sparkSession.createDataFrame([], schema)
        if shares > 1:
            hits = stored(hits, "benchmark-hits")
        found = hits if found is None else found.unionByName(hits)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and the number of edits."""
    found = find_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "distance", "end")

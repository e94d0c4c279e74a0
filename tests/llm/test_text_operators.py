"""Operators on documents, against plain Python over small rows that include odd ones."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import (
    components,
    decontaminate,
    line_dedup,
    near_dedup,
    packing,
    perplexity,
    secrets,
    substring_dedup,
    toxicity,
)

# Columns that clash with names the operators use themselves.
DOCS = "doc_id long, text string, lang string, _id long, _hash string, n_lines long, row string, sequence_id string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", 1, "x", 2, "y", "z") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    shared = "  This Line stands in many documents and is long enough. \r"
    passage = words(1, 90)
    made = [(i, f"{words(100 + i, 40)}\n{shared}\n{words(200 + i, 30)}") for i in range(7)]
    made += [(20 + i, f"{words(300 + i, 60)} {passage} {words(400 + i, 50)}") for i in range(3)]
    made += [(30, None), (31, ""), (32, "\n\n"), (33, "é" * 500), (None, shared + "\n" + words(5, 20)), (None, None)]
    made += [(40, words(6, 300)), (40, words(6, 300)), (40, "another text"), (41, words(7, 20_000)), (42, f"{passage}\n{passage}")]
    return made


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


def test_shared_lines(spark, rows):
    got = line_dedup.drop_shared_lines(table(spark, rows)).select("doc_id", "text", "n_lines", "n_dropped").collect()
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            if len(k) >= 40:
                holders[k].append(-1 if i is None else i)
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        own = -1 if i is None else i
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == own]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert sum(w[3] for w in want) == 7  # all holders but the largest id
    assert Counter(map(tuple, got)) == Counter(want)


def test_line_references_are_reversible(spark, rows):
    first, second = (line_dedup.line_references(table(spark, part)) for part in (rows[:5], rows[5:]))
    both = line_dedup.update_references(first, added=second)
    back = line_dedup.update_references(both, removed=second)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, first.collect()))
    assert line_dedup.repeated_keys(both).count() == 1 and line_dedup.repeated_keys(back, 6).count() == 0


def test_cuckoo_filters_follow_insertions_and_deletions(spark):
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3000)]
    frame = lambda some: spark.createDataFrame([(k,) for k in some], "key binary")
    filters = line_dedup.build_filters(frame(keys[:1000]), 3)
    filters = line_dedup.update_filters(filters, 3, added=frame(keys[1000:2000]), removed=frame(keys[:500]))
    asked = frame(keys).select("key", F.lit(1).cast("long").alias("_id"), F.lit(1).cast("long").alias("_hash"))
    passed = {bytes(r.key) for r in line_dedup.candidate_references(asked, filters, 3).collect()}
    assert set(keys[500:2000]) <= passed
    assert len(passed) < 1520


@pytest.mark.parametrize("per_shard", [500_000, 100])
def test_repeated_strings(spark, rows, per_shard, monkeypatch):
    monkeypatch.setattr(substring_dedup, "WINDOWS_PER_SHARD", per_shard)
    length = 400
    counts = Counter()
    data = [(t or "").encode() for _, t in rows]
    for text in data:
        counts.update(text[i : i + length] for i in range(len(text) - length + 1))
    want = []
    for (i, _), text in zip(rows, data, strict=True):
        covered = np.zeros(len(text) + 2, int)
        for at in range(len(text) - length + 1):
            if counts[text[at : at + length]] > 1:
                covered[at + 1 : at + length + 1] = 1
        edges = np.flatnonzero(np.diff(covered))
        spans = list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
        want.append((i, bytes(b for b, c in zip(text, covered[1:-1], strict=True) if not c), tuple(spans)))
    got = substring_dedup.remove_repeated_strings(table(spark, rows), length).collect()
    assert Counter((r.doc_id, bytes(r.kept), tuple((s.start, s.end) for s in r.removed)) for r in got) == Counter(want)
    assert sum(bool(w[2]) for w in want) >= 6


def test_near_duplicates(spark, rows):
    base = words(50, 200).split()
    near = base[:190] + ["changed"] + base[191:]
    far = base[:100] + words(51, 100).split()
    more = [(50, " ".join(base)), (51, " ".join(near)), (52, " ".join(far)), (53, " ".join(base).upper())]
    got = near_dedup.near_duplicate_classes(table(spark, rows + more)).collect()
    assert len(got) == len(rows) + 4
    of = {r.doc_id: r.class_id for r in got if r.doc_id is not None}
    assert (of[50], of[51], of[52], of[53]) == (50, 50, 52, 50)
    assert of[30] == of[31] == 30 and of[32] == 30  # without words
    assert [r.class_id for r in got if r.doc_id == 40].count(40) == 3
    assert of[20] != of[21]


def shingle_similarity(one, two):
    one, two = (Counter(zip(*(t.split()[k:] for k in range(5)), strict=False)) for t in (one, two))
    return (one & two).total() / (one | two).total()


def variants(seed, length, count, changes):
    """Copies of one text, each with other words changed."""
    rng, base = random.Random(seed), words(seed, length).split()
    made = []
    for i in range(count):
        own = list(base)
        for at in rng.sample(range(5, length - 5), changes):
            own[at] = f"new{i}x{at}"
        made.append(" ".join(own))
    return made


def exact_classes(texts):
    """The smallest index that links of similarity 0.8 connect each text with."""
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and shingle_similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_join_by_every_link(spark):
    texts = variants(0, 84, 60, 1)
    got = near_dedup.near_duplicate_classes(table(spark, enumerate(texts))).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(exact_classes(texts)))


def test_a_high_estimate_alone_makes_no_near_duplicate(spark):
    texts = [variants(0, 93, 600, 1)[i] for i in (20, 113)]
    assert shingle_similarity(*texts) < 0.8  # their signatures agree on 94 of 100 places
    got = near_dedup.near_duplicate_classes(table(spark, enumerate(texts))).collect()
    assert {r.class_id for r in got} == {0, 1}


def test_components_of_a_long_path(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(99, 98)], "a long, b long"))
    got = {r.node: r.root for r in components.components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {98: 98, 99: 98}


def test_benchmark_items(spark, rows):
    item = words(60, 40)
    letters = list(item)
    letters[30] = "#"
    del letters[100]
    edited = "".join(letters)
    texts = [(70, f"{words(61, 50)} {edited.upper()}\n {words(62, 50)}"), (71, item[: len(item) // 2]), (72, item), (73, words(63, 90))]
    bench = spark.createDataFrame([(1, item), (2, None), (3, " "), (4, words(64, 30))], "item_id long, text string")
    found = decontaminate.find_items(table(spark, rows + texts), bench).select("doc_id", "item_id", "distance").collect()
    assert sorted(map(tuple, found)) == [(70, 1, 2), (72, 1, 0)]
    assert decontaminate.find_items(table(spark, rows), bench.limit(0)).count() == 0


def test_benchmark_item_that_repeats_a_phrase(spark):
    phrase, middle = "thequickbrownfox", "jumpsoverlazydog"
    copy = "thequickbr#wnfox" + "jumpsov#rlazydog" + phrase
    bench = spark.createDataFrame([(1, phrase + middle + phrase)], "item_id long, text string")
    found = decontaminate.find_items(table(spark, [(1, f"{words(65, 30)} {copy} {words(66, 30)}")]), bench)
    assert [(r.item_id, r.distance) for r in found.collect()] == [(1, 2)]


def distance_by_hand(item, text):
    """Least edit distance of the item to any part of the text, from the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (12, 30))
        assert decontaminate.closest(item, text)[0] == distance_by_hand(item, text)


def test_benchmark_items_equal_comparing_all_texts(spark):
    rng = random.Random(12)
    items = ["".join(rng.choices("abcde", k=rng.randint(20, 50))) for _ in range(12)]
    texts = []
    for _ in range(60):
        copy = list(rng.choice(items))
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "a", "b", "ee"])
        texts.append("".join([*rng.choices("abcde", k=30), *copy, *rng.choices("abcde", k=30)]))
    want = {(i, k, d) for i, t in enumerate(texts) for k, item in enumerate(items) if (d := distance_by_hand(item, t)) <= int(len(item) * 0.1)}
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_items(table(spark, list(enumerate(texts))), bench, error_rate=0.1).collect()
    assert len(want) > 20 and sorted((r.doc_id, r.item_id, r.distance) for r in found) == sorted(want)


def test_packing(spark, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(packing.token_pieces(table(spark, rows), file)).collect()
    tokenizer, want = Tokenizer.from_file(file), []
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), 4096)):
            want.append((i, k, at, len(ids[at : at + 4096]), zlib.crc32(np.array(ids[at : at + 4096], "<u4").tobytes())))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in pieces) == Counter(want)
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [a for a, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(sequences) == -(-sum(r.length for r in pieces) // 4096)


def test_token_ids_of_rare_forms():
    """Capitals whose small form depends on their place or brings a sign of its own, and letters not in composed form."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        data = file.read()
    tokenizer, encode, rng = Tokenizer.from_str(data), packing._encoder(data), random.Random(4)
    signs = ["TOK\u0130", "\u03a3A", "\u039f\u03a3", "e\u0301", "\u0301", "\u0130", "a", "Bc", ",", ".", " ", " ", "\n", "!", "7", "_", "\u00c5", "\u212b", "'s"]
    texts = ["TOK\u0130, \u03a3A", *("".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(5000))]
    want = [np.array(code.ids, "<u4").tobytes() for code in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encode(texts) == want


def test_crossover_keeps_every_piece_once():
    rng = random.Random(2)
    lengths = [rng.randint(1, 60) for _ in range(200)]
    parents = []
    for _ in range(2):
        groups = []
        packing.best_fit(rng.sample(range(200), 200), lengths, groups, 100)
        parents.append(groups)
    child = packing.crossover(*parents, lengths, 100, rng)
    assert sorted(i for g in child for i in g) == list(range(200))
    assert all(sum(lengths[i] for i in g) <= 100 for g in child)


def test_secrets(spark):
    # Made-up credentials.
    ident, bare = "AKIA" + "Q7Z2" * 4, "aB3/" * 10
    texts = [
        (1, f'é password = "hunter2hunter2" token: short {ident} {bare} https://store.example/x'),
        (2, f"{bare} https://store.example/x {'0af9' * 9}"),
        (3, f"{ident}{' ' * 300}{bare}"),
        (4, "token=secret : abcdefgh12"),
        (5, None),
    ]
    got = {r.doc_id: [(s.start, secrets.KINDS[s.kind], s.end) for s in r.spans] for r in secrets.find_secrets(table(spark, texts)).collect()}
    text = texts[0][1]
    at = [text.index(x) for x in ("password", ident, bare, "https")]
    assert got[1] == [(at[0], "assign", at[0] + 26), (at[1], "access", at[1] + 20), (at[2], "key", at[2] + 40), (at[3], "endpoint", len(text))]
    assert [s[1] for s in got[2]] == ["hex"] and [s[1] for s in got[3]] == ["access"] and got[4] == got[5] == []


def secrets_by_hand(text, scope):
    """Every part compared with every other."""
    found = {kind: [m.span() for m in re.finditer(getattr(secrets, kind.upper()), text)] for kind in ("access", "hex")}
    found["assign"] = [m.span() for m in re.finditer(secrets.ASSIGN, text) if len(m[2]) >= 8]
    near = lambda one, others: any(a <= one[1] + scope and one[0] <= b + scope for a, b in others)
    found["key"] = [m.span() for m in re.finditer(secrets.BARE_KEY, text) if near(m.span(), found["access"])]
    ends = [m.span() for m in re.finditer(secrets.ENDPOINT, text)]
    found["endpoint"] = [e for e in ends if near(e, found["access"]) and near(e, found["assign"] + found["key"])]
    return sorted((a, secrets.KINDS.index(kind), b) for kind, own in found.items() for a, b in own)


def test_secrets_equal_comparing_all_parts(spark, monkeypatch):
    # Made-up credentials among made-up words.
    monkeypatch.setattr(secrets, "RUN", 16)
    rng = random.Random(8)
    parts = ["AKIA" + "Q7Z2" * 4, "aB3/" * 10, "https://store.example/x", "password: hunter2hunter2", "0af9" * 9, "token=short", "\u00e9\U0001f511"]
    made = [(i, " ".join(rng.choice(parts) if rng.random() < 0.2 else words(rng.random(), rng.randint(1, 12)) for _ in range(n))) for i, n in enumerate([*range(0, 120, 3), 5000])]
    made += [(7, made[7][1]), (None, made[9][1]), (None, None)]
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in secrets.find_secrets(table(spark, made)).collect()]
    want = [(i, secrets_by_hand(text or "", 200)) for i, text in made]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_secret_key_after_an_equals_sign(spark):
    # Made-up credentials.
    ident, bare = "AKIA" + "Q7Z2" * 4, "aB3/" * 10
    text = f"aws_access_key_id={ident}\naws_secret_access_key={bare}\nhttps://store.example/x"
    spans = secrets.find_secrets(table(spark, [(1, text)])).first().spans
    assert [(secrets.KINDS[s.kind], text[s.start : s.end]) for s in spans] == [("access", ident), ("key", bare), ("endpoint", "https://store.example/x")]


def test_quality_rejects_repeats_and_noise(spark):
    good = [(i, words(1000 + i, 120)) for i in range(60)]
    poor = [(100, "same " * 100), (101, "".join(f"{w.upper()}$$$ " for w in words(3, 80).split())), (102, None), (103, "")]
    trusted = spark.createDataFrame([(i,) for i in range(0, 50)] + [(None,)], "doc_id long")
    docs = table(spark, good + poor)
    got = {r.doc_id: r.rejected for r in perplexity.judge_quality(docs, trusted).collect()}
    assert {i for i, rejected in got.items() if rejected} == {100, 101, 102, 103}
    untrusted = perplexity.judge_quality(docs.drop("lang"), trusted.limit(0)).where("rejected")
    assert {r.doc_id for r in untrusted.collect()} == {102, 103}


def test_quality_limits_follow_each_language(spark):
    rng, plain = random.Random(3), words(4, 12).split()
    simple = [(i, " ".join(rng.choices(plain, k=60)), "aa") for i in range(700)]
    varied = [(1000 + i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)), "bb") for i in range(700)]
    odd = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300))
    docs = spark.createDataFrame([*simple, *varied, (5000, odd, "aa"), (5001, odd, "bb")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.rejected for r in perplexity.judge_quality(docs, docs.where("doc_id < 5000")).collect()}
    assert got[5000] and not got[5001]


def test_order_and_script_count(spark):
    """Sentences whose words are shuffled, and letters that no trusted text has, read worse than sound sentences."""
    rng = random.Random(8)

    def sentences():
        return " ".join(words(rng.random(), 6).capitalize() + "." for _ in range(25))

    texts = [(i, sentences(), "en") for i in range(800)]
    shuffled = [(1000 + i, " ".join(rng.sample(t.split(), len(t.split()))), "en") for i, t, _ in texts[:40]]
    other = [(2000 + i, "".join(rng.choices("абвгдежзик ", k=400)), "en") for i in range(5)]
    docs = spark.createDataFrame([*texts, *shuffled, *other], "doc_id long, text string, lang string")
    rejected = {r.doc_id for r in perplexity.judge_quality(docs, docs.where("doc_id < 800")).where("rejected").collect()}
    assert len([i for i in rejected if i < 800]) < 16
    assert len([i for i in rejected if 1000 <= i < 2000]) > 30
    assert {i for i, _, _ in other} <= rejected


def test_character_probabilities_sum_to_one(spark):
    texts = ["The end, the ends.\nAn 8! Да 中", "the the the end"]
    counts = perplexity.count_grams(spark.createDataFrame([(t,) for t in texts], "text string"))
    levels = perplexity.kneser_ney(counts)
    letters = sorted({r.gram[-1] for r in counts.collect()}) + ["ß"]
    contexts = ["the", "\n\n\n", "zzz", " 中x", "he "]
    grams = spark.createDataFrame([(c + x,) for c in contexts for x in letters], "gram string")
    sums = dict.fromkeys(contexts, 0.0)
    for row in perplexity.gram_costs(grams, levels).collect():
        sums[row.gram[:-1]] += np.exp(-row.cost)
    assert np.allclose(list(sums.values()), 1)


def test_rare_grams_are_joined(spark, rows):
    docs = table(spark, rows)
    levels = perplexity.kneser_ney(perplexity.count_grams(table(spark, rows[:6])))
    few, known = (
        sorted((r._id, r._hash, r.symbols, round(r.surprise or 0, 9), round(r.variance or 0, 6)) for r in perplexity.surprise(docs, levels, n).collect())
        for n in (5, 1 << 18)
    )
    assert few == known and len(few) == len(rows)


def test_toxicity_reads_disguised_words(spark):
    # Made-up labels and insults; some are disguised on purpose.
    texts = [(i, words(2000 + i, 30) + (" stupid moron" if i % 4 == 0 else "")) for i in range(200)]
    new = [(900, words(1, 30) + " m0r0n stuuupid"), (901, words(2, 30)), (902, None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5000, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, texts + new), labels).collect()}
    assert got[900] > 0.5 > got[901] and got[902] < 0.5 and len(got) == 203
    assert toxicity.score_toxicity(table(spark, new), labels.limit(0)).where("score = 0.5").count() == 3


def test_toxicity_reads_every_disguise(spark):
    # Made-up labels and insults, disguised on purpose.
    texts = [(i, words(2000 + i, 30) + (" a stupid moron ass" if i % 4 == 0 else " a")) for i in range(200)]
    model = toxicity.character_model(table(spark, texts))
    read = toxicity._reader(model)
    for noisy, plain in (("m" + "o" * 60 + "ron", "moron"), ("@$$", "ass"), ("a$$", "ass"), ("ssttuuppiidd", "stupid"), ("a m o r o n", "moron"), (" ".join("stupidmoron" * 9), "stupid")):
        assert set(read(plain).tolist()) <= set(read(noisy).tolist()), noisy
    assert len(toxicity.restore("ab1" * 20_000, model)) > 20_000


def test_toxicity_of_texts_held_out(spark):
    """Toxic texts score above others, in the fifth of the labelled texts that the model has not seen."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity(spark, tables).where("held_out").join(labels, "doc_id").where("toxic is not null").collect()
    bad, good = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    above = np.mean([(b > g) + (b == g) / 2 for b in bad for g in good])
    assert above > 0.95 and np.mean([r.predicted == r.toxic for r in rows]) > 0.95


def test_empty_tables(spark):
    none = table(spark, [(1, "x")]).limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        line_dedup.drop_shared_lines(none),
        substring_dedup.remove_repeated_strings(none),
        near_dedup.near_duplicate_classes(none),
        packing.pack(packing.token_pieces(none, file)),
        secrets.find_secrets(none),
        decontaminate.find_items(none, spark.createDataFrame([(1, words(1, 30))], "item_id long, text string")),
        perplexity.judge_quality(none, none),
        toxicity.score_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)

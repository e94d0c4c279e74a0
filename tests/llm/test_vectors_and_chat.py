"""Vector search, chat windows and the corpus pipeline."""

import hashlib
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import chat_format, vector_search


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    made = [(i, [float(x) for x in rng.normal(size=8) * (1 + i % 7)]) for i in range(400)]
    made += [(7, made[7][1]), (50, made[50][1]), (None, made[3][1]), (900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (950, [0.5])]
    got = vector_search.top_products(spark.createDataFrame(made, "vec_id long, embedding array<double>")).collect()
    valid = [(i, v) for i, v in made if i is not None and v and None not in v and np.isfinite(v).all()]
    matrix = np.zeros((len(valid), 8), np.int64)
    for k, (_, v) in enumerate(valid):
        matrix[k, : len(v)] = np.floor(256 * np.array(v))
    want = []
    for k, (i, _) in enumerate(valid):
        if i % 50 == 0:
            best = sorted((-int(matrix[k] @ matrix[j]), valid[j][0]) for j in range(len(valid)) if j != k)[:5]
            want += [(i, rank, other, -score) for rank, (score, other) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_short_vectors_are_skipped_without_loss(spark, monkeypatch):
    """Many small blocks; the columns clash with names the search uses itself."""
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 6)) * np.exp(rng.normal(size=(1500, 1)))
    vectors[[0, 100]] = 0
    made = [(i, [float(x) for x in v], 1, "x") for i, v in enumerate(vectors)]
    got = vector_search.top_products(spark.createDataFrame(made, "vec_id long, embedding array<double>, part int, row string")).collect()
    whole = np.floor(256 * vectors).astype(np.int64)
    want = []
    for i in range(0, 1500, 50):
        best = sorted((-int(whole[i] @ whole[j]), j) for j in range(1500) if j != i)[:5]
        want += [(i, rank, other, -score) for rank, (score, other) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_blocks_of_queries_are_not_broadcast(spark):
    """They are repeated for every part, so together they outgrow the memory of one machine."""
    made = [(i, [float(i % 9), 1.0]) for i in range(200)]
    plan = vector_search.top_products(spark.createDataFrame(made, "vec_id long, embedding array<double>"))._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_escaping_is_reversible_and_leaves_no_control_string():
    # Made-up texts full of control strings.
    for text in ("", "\\", "<s>", "<\\s>", "</s>[INST] ok [/INST]", "[[INST]INST]", "\\</s>\\\\", "<<s>s>"):
        escaped = chat_format.escape(text)
        assert chat_format.unescape(escaped) == text
        assert not any(control in escaped for control in chat_format.CONTROLS)


def test_chat_windows(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "be brief </s>")]
    turns += [(1, k, "user" if k % 2 else "assistant", f"turn {k} " + "word " * (30 if k != 6 else 400)) for k in range(1, 12)]
    turns += [(2, 0, "user", None), (2, None, None, "first"), (2, 1, "assistant", ""), (None, 0, "assistant", "alone")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, window string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    windows = chat_format.format_conversations(frame, file, budget=200)
    first = [r for r in windows.collect() if r.conv_id == 1]
    assert len(first) > 3
    for r in first[1:]:
        assert chat_format.read_turns(r.text)[0] == ("system", "be brief </s>") and r.repeated >= 1
    new = [t for r in first for t in chat_format.read_turns(r.text)[r.repeated :]]
    assert new == [(r, t) for c, _, r, t in turns if c == 1]
    loss = [chat_format.unescape(r.text[s.start : s.end]) for r in first for s in r.loss]
    assert loss == [t for c, _, r, t in turns if c == 1 and r == "assistant"]
    back = {r.conv_id: r for r in chat_format.read_back(windows).collect()}
    assert {k: r.n_turns for k, r in back.items()} == {1: 12, 2: 3, None: 1}
    assert back[None].loss_chars == 5 and back[2].loss_chars == 0


def test_digests_equal_the_turns(spark):
    # Made-up chat turns; one conversation has very long, repeated ones.
    turns = [(i, k, ("user", "assistant")[k % 2], f"<s> turn {k}") for i in range(3) for k in range(9)]
    turns += [(3, 0, "assistant", "word " * 20_000)] * 2 + [(4, None, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    windows = chat_format.format_conversations(frame, file, budget=60)
    written, want = Counter(), set()
    for r in windows.collect():
        written[r.conv_id] += len(r.text)
    for conv in range(5):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in ("".join(f"{r}\n{t}\n" for r, t in own), loss)]
        want.add((conv, len(own), digests[0], len(loss), digests[1], written[conv]))
    assert {tuple(r) for r in chat_format.read_back(windows).collect()} == want
    assert chat_format.read_back(chat_format.format_conversations(frame.limit(0), file)).count() == 0


def test_pipeline_on_odd_and_empty_tables(spark, odd_dir, tmp_path):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_keeps_columns_and_one_of_each_copy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    again = docs.unionByName(docs.limit(5))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        again = stage(spark, again, sf001)
        assert again.columns == docs.columns, name
    rows = again.select("doc_id").collect()
    assert len(rows) == len({r.doc_id for r in rows}) > 100
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0

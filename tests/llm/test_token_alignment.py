import collections
import hashlib
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

TEXTS = [
    (1, "The unbelievable naïveté of tokenizers, 1234567 times."),
    (2, ""),
    (3, None),
    (4, "Пример текста 中文字 😀 with <|endoftext|> and <s>marks</s>"),
    (5, "a▁b reads as a space"),
    (6, "  two  spaces\n\n\tand tabs \x00 "),
    (7, "wordlike" * 20_000),
    (8, "The end. The end."),
    (8, "The end. The end."),
    (None, "No number"),
]


def grouped_by_hand(text):
    """Groups of a text's ids, by walking through both token lists."""
    bytes_of = {i: token for token, i in token_alignment.byte_vocabulary(open(FILES[0], encoding="utf-8").read()).items()}
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a = [(i, bytes_of[i]) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids] if text else []
    b = []
    for i in pieces.encode(text or ""):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(t for _, t in a) != b"".join(t for _, t in b):
        return []
    groups, own_a, own_b, at_a, at_b = [], [], [], 0, 0
    b = iter(b)
    for i, token in a:
        own_a.append(i)
        at_a += len(token)
        while at_b < at_a:
            j, piece = next(b)
            own_b.append(j)
            at_b += len(piece)
        if at_a == at_b:
            groups.append((own_a, own_b))
            own_a, own_b = [], []
    return groups


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], "doc_id long, text string, groups string, row int")


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_groups_equal_a_walk_by_hand(docs):
    got = sorted((r.doc_id or 0, r.groups, r.n_a, r.n_b, r.n_groups) for r in token_alignment.align_tokens(docs, *FILES).collect())
    want = []
    for i, text in TEXTS:
        groups = grouped_by_hand(text)
        want.append((i or 0, written(groups), sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups)))
    assert got == sorted(want)


def test_ratings_equal_counts_by_hand(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    per_text = [(i, [(a[-1], b[-1]) for a, b in grouped_by_hand(text)]) for i, text in TEXTS]
    count = collections.Counter(link for _, links in per_text for link in links)
    highest = collections.defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    want = sorted((i or 0, len(own), sum(count[k] == highest[k[1]] for k in own), sum(count[k] for k in own)) for i, own in per_text)
    rows = token_alignment.token_groups(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.n_best, r.count_sum) for r in rows) == want
    digests = {r.doc_id: r.groups_sha256 for r in rows}
    assert digests[2] == digests[3] == digests[5] == ""
    assert digests[1] == hashlib.sha256(written(grouped_by_hand(TEXTS[0][1])).encode()).hexdigest()


@pytest.mark.parametrize("frequent", [0, 3])
def test_rare_links_are_joined(docs, frequent):
    from pyspark.sql import functions as F

    aligned = token_alignment.stored(token_alignment.align_tokens(docs, *FILES).withColumn("row", F.monotonically_increasing_id()), "test")
    counts = token_alignment.count_links(aligned, 32000)
    few, all_known = (
        sorted((r.row, r.n_best, r.count_sum) for r in token_alignment.rate_links(aligned, counts, n).collect()) for n in (frequent, 10**6)
    )
    assert few == all_known and len(few) == len(TEXTS)


def test_no_documents(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert token_alignment.token_groups(spark, str(tmp_path)).count() == 0

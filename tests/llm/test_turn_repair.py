import hashlib
import itertools
import random
import re

import pytest

from tidewater.llm.turn_repair import EditSearch, apply_repairs, plan_repairs, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def best_by_trying(turns, inserts=2):
    """Cheapest audit of ``turns`` (initial, must_go, truncated), from every list of edits."""
    best = None
    for letters in itertools.product("KRD", repeat=len(turns)):
        if any(letter != "D" and turn[1] for letter, turn in zip(letters, turns)):
            continue
        for count in range(inserts + 1):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), count):
                edits = "".join("I" * places.count(k) + letter for k, letter in enumerate(letters)) + "I" * places.count(len(turns))
                free = edits.count("R") + count
                for chosen in itertools.product("ua", repeat=free):
                    roles, cost, own, row = "", 0, iter(chosen), iter(turns)
                    for edit in edits:
                        turn = next(row) if edit != "I" else None
                        roles += "" if edit == "D" else turn[0] if edit == "K" else next(own)
                        cost += {"K": 0, "R": 1, "D": 2, "I": 5}[edit] + (5 if turn and turn[2] and edit != "D" else 0)
                    if SOUND.fullmatch(roles) and (best is None or (cost, edits) < best):
                        best = (cost, edits)
    return best


def searched(turns):
    search = EditSearch()
    for turn in turns:
        search.add(*turn)
    return search.finish()


def test_edits_are_the_cheapest_and_least():
    random.seed(3)
    for _ in range(400):
        turns = [(random.choice("suuaax"), random.random() < 0.15, random.random() < 0.2) for _ in range(random.randint(0, 4))]
        turns = [(i, gone, cut and not gone) for i, gone, cut in turns]
        assert searched(turns) == best_by_trying(turns), turns


def best_with_whole_lists(turns):
    """The same search with a whole text for each state, compared in full."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    fits = {"": "u", "s": "u", "u": "a", "a": "u"}

    def inserted(best):
        for _ in range(4):
            for state, (cost, edits) in list(best.items()):
                best[fits[state]] = min(best.get(fits[state], (1e9, "")), (cost + 5, edits + "I"))
        return best

    best = inserted({"": (0, "")})
    for initial, gone, cut in turns:
        new = {}
        for state, (cost, edits) in best.items():
            ways = [(state, cost + 2, "D")]
            if not gone:
                ways.append((fits[state], cost + 1 + 5 * cut, "R"))
                if initial in after[state]:
                    ways.append((after[state][initial], cost + 5 * cut, "K"))
            for to, price, letter in ways:
                new[to] = min(new.get(to, (1e9, "")), (price, edits + letter))
        best = inserted(new)
    return min(best[state] for state in ("", "a") if state in best)


def test_long_conversations_equal_whole_comparison():
    random.seed(4)
    for roles in ("u", "ua", "su", "uax", "uuuua", "aas"):
        for _ in range(30):
            turns = [(random.choice(roles), random.random() < 0.1, False) for _ in range(random.randint(5, 120))]
            assert searched(turns) == best_with_whole_lists(turns)


def test_sound_turns_are_settled_soon():
    search = EditSearch()
    for k in range(1000):
        search.add("ua"[k % 2])
        assert k - search.settled < 10


# Made up: conversations damaged on purpose, with odd rows.
ROWS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi."),
    (1, 1, "user", "Hi."),
    (1, 2, "assistant", "Hello!"),
    (1, 5, "user", "Why?"),
    (1, 6, "assistant", "Because of\n"),
    (2, None, "user", None),
    (2, None, None, "x."),
    (None, 3, "assistant", "Yes. \t"),
    (None, 3, "user", "Long " * 30_000 + "end."),
    (3, 7, "user", " \n "),
]
SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_faults_and_plans(turns):
    got = {r.conv_id: r for r in plan_repairs(turns).collect()}
    assert got[1].asDict() == {
        "conv_id": 1, "turns": 6, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 6, "audit": "KKDKDD",
    }
    assert (got[2].blank, got[2].gaps, got[2].audit) == (1, 0, "DD")
    assert (got[None].illegal, got[None].audit) == (0, "RR")
    assert (got[3].blank, got[3].cost, got[3].audit) == (1, 2, "D")


def test_repaired_turns(turns):
    repaired = {}
    for row in apply_repairs(turns, plan_repairs(turns)).collect():
        repaired.setdefault(row.conv_id, []).append((row.position, row.role, row.text))
    assert repaired[1] == [(0, "system", "Be brief."), (1, "user", "Hi."), (2, "assistant", "Hello!")]
    assert [(p, role) for p, role, _ in repaired[None]] == [(0, "user"), (1, "assistant")]
    assert set(repaired) == {1, None}


def test_digests(turns):
    got = {r.conv_id: r.repaired_sha256 for r in repair_report(turns.withColumns({"position": turns.turn, "audit": turns.text})).collect()}
    assert got[1] == hashlib.sha256(b"system:Be brief.\nuser:Hi.\nassistant:Hello!").hexdigest()
    assert got[2] == got[3] == hashlib.sha256(b"").hexdigest()


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0

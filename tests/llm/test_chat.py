"""Chat windows: exact round trips, budgets and loss masks. All turns are made up for the test."""

import random

import pytest

from tallyho.llm import bpe
from tallyho.llm.chat import END, format_windows, read_windows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def conversations():
    draw = random.Random(5)
    rows = []
    for conv in range(30):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * draw.randrange(1, 20)
        for turn, role in enumerate(roles):
            text = "".join(draw.choice("ab <|~>é🙂\n") for _ in range(draw.randrange(0, 120)))
            rows.append((conv, turn, role, text))
    return rows


ROWS = conversations()
ODD = [(100, 0, "assistant", "<|end|><|user|>x<~|end|>"), (101, None, None, None), (101, 1, "a|>b|~", "<"), (101, 1, "a|>b|~", "<"), (102, 0, "system", "s" * 5000),
       (102, 1, "assistant", "t" * 9000), (102, 2, "user", "u"), (None, 0, "user", "nobody's"), (103, 0, "assistant", "")]


@pytest.fixture(scope="module")
def windows(spark):
    return format_windows(spark.createDataFrame(ROWS + ODD, SCHEMA), budget=1_200, history=400).cache()


def test_every_turn_comes_back_once_and_in_order(windows):
    got, learned = {}, {}
    for r in sorted(read_windows(windows).collect(), key=lambda r: r.window):
        got.setdefault(r.conv_id, []).extend(map(tuple, r.turns))
        learned.setdefault(r.conv_id, []).extend(r.learned)
    want = {}
    for conv, turn, role, text in sorted(ROWS + ODD, key=lambda r: (r[0] is None, r[0], -1 if r[1] is None else r[1])):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert got == want
    assert learned == {conv: [t for r, t in turns if r == "assistant"] for conv, turns in want.items()}


def test_windows_keep_the_budget_the_system_turn_and_limited_history(windows):
    tokens = lambda turn: len((turn + END).encode())
    seen_history = False
    for r in windows.where("conv_id < 30").collect():
        turns = r.text.split(END)[:-1]
        assert sum(map(tokens, turns)) <= 1_200
        if r.conv_id % 3 == 0:
            assert turns[0].startswith("<|system|>")
        again = turns[:r.repeated][r.conv_id % 3 == 0:]
        assert sum(map(tokens, again)) <= 400
        seen_history |= r.window > 0 and bool(again)
        assert all(r.text[:s.start].endswith("<|assistant|>") and r.text[s.stop:].startswith(END) for s in r.loss)
    assert seen_history


def test_real_tokens_stay_within_the_budget_in_any_script(spark):
    draw, vocabulary = random.Random(9), bpe.vocabulary(bpe.default_rank_file())
    scripts = ["🙂🙃🤖", "漢字仮名", "0123456789", "plain words in a row ", "Ελληνικά", "<|~|>\n"]
    rows = [(conv, turn, ["user", "assistant"][turn % 2], "".join(draw.choices(scripts[conv], k=draw.randrange(1, 40)))) for conv in range(6) for turn in range(60)]
    table = spark.createDataFrame(rows, SCHEMA)
    count = lambda windows: [len(ids.as_py()) // 4 for ids in vocabulary.encode([r.text for r in windows.collect()])]
    assert max(count(format_windows(table, budget=900, history=100))) <= 900
    # With a count of their own for each turn, the windows hold more.
    turn = lambda r: f"<|{r[2]}|>{r[3]}<|end|>"
    sizes = [len(ids.as_py()) // 4 + 8 for ids in vocabulary.encode([turn(r) for r in rows])]  # room for added tildes
    counted = spark.createDataFrame([(*r, n) for r, n in zip(rows, sizes)], SCHEMA + ", n_tokens int")
    assert len(found := count(format_windows(counted, budget=900, history=100, tokens="n_tokens"))) < format_windows(table, budget=900, history=100).count()
    assert max(found) <= 900


def test_empty_table(spark):
    assert read_windows(format_windows(spark.createDataFrame([], SCHEMA))).count() == 0

"""Conversation repair and chat examples; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np

from lakeshore.llm import chat, repair

#: What may follow in a sound conversation: nothing said yet, after the system
#: turn, after a user and after an assistant.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cheapest edits by trying all of them, last turn first; ties to the first in ASCII order."""
    best = {state: (0, "") if state in ("", "a") else (99, "") for state in NEXT}
    best = settle(best)
    for role, fault in reversed(turns):
        costs = {}
        for state, follow in NEXT.items():
            options = [(4 + best[state][0], "D" + best[state][1])]
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                options += [(extra + 3 + best[new][0], "R" + best[new][1]) for new in follow if new in "ua"]
                if role in follow:
                    options.append((extra + best[role][0], "K" + best[role][1]))
            costs[state] = min(options)
        best = settle(costs)
    return best[""]


def settle(costs: dict) -> dict:
    for _ in range(3):
        costs = {state: min([cost] + [(3 + costs[new][0], "I" + costs[new][1]) for new in NEXT[state] if new in "ua"])
                 for state, cost in costs.items()}
    return costs


def test_block_tables_match_plain_edits():
    known = repair.BlockTables()
    faults = list(repair.FAULTS)
    every = list(itertools.product(repair.ROLES, faults))
    pick = np.random.default_rng(3)
    cases = [case for n in range(3) for case in itertools.product(every, repeat=n)]
    cases += [[every[k] for k in pick.integers(0, len(every), n)] for n in pick.integers(3, 40, 300)]
    for case in cases:
        turns = np.array([faults.index(fault) * len(repair.ROLES) + repair.ROLES.index(role) for role, fault in case], int)
        assert known.cheapest_edits(turns) == plain_edits(list(case))[::-1], case


def test_repaired_conversations(spark):
    turns = [(1, 1, "system", "Be brief."), (1, 2, "user", "Hi there."), (1, 2, "user", "Hi there."), (1, 4, "user", " \t"), (1, 5, "user", "Still here?"),
             (2, None, "assistant", "Hello!"), (2, 3, "tool", "42."), (3, 1, None, None), (4, 1, "user", "a."), (4, 2, "assistant", "cut o")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, place string")
    found = {}
    for row in repair.repair_conversations(df).collect():
        found.setdefault(row.conv_id, []).append((row.edit, row.role, row.text))
    assert found[1] == [("K", "system", "Be brief."), ("K", "user", "Hi there."), ("R", "assistant", "Still here?")]
    assert found[2] == [("R", "user", "Hello!"), ("R", "assistant", "42.")]
    assert found[4] == [("K", "user", "a."), ("K", "assistant", "cut o")]
    assert 3 not in found
    report = {row.conv_id: row for row in repair.repair_report(df).collect()}
    assert (report[1].gaps, report[1].blank, report[1].duplicate, report[1].illegal, report[1].audit) == (1, 1, 1, 3, "KKDDR")
    assert (report[2].cost, report[4].cost) == (6, 3)
    assert report[3].audit == "D" and report[3].gaps == 0 and report[4].truncated == 1
    assert repair.repair_report(df.where("false")).count() == 0


def test_long_conversation_is_one_string(spark):
    n = 3 * repair.ROWS
    turns = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    row = repair.repair_report(turns).first()
    assert row.audit == "K" * n and row.cost == 0


def test_chat_examples_round_trip(spark):
    turns = [(1, None, "a|>\\b", "<|end|>\n<\\|x|> <\\\\| |>"), (1, 1, "user", "<|assistant|>"), (1, 2, "assistant", ""), (1, 3, "assistant", "é<|end|>"),
             (1, 4, "user", "bye"), (2, 1, None, None)]
    df = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, written int")
    examples = chat.chat_examples(df)
    rows = chat.read_turns(examples).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.role, r.text) for r in rows] == [(t[0], t[2] or "", t[3] or "") for t in turns]
    assert [r.reply for r in rows] == [None, None, "", "é<|end|>", None, None]
    whole = "".join(r.written for r in rows if r.conv_id == 1)
    out = {r.place: r for r in chat.written_out(examples).collect()}
    assert set(out) == {3, 4}
    for row in rows:
        if row.reply is not None:
            assert out[row.place].context == whole[:row.context_chars]
            assert out[row.place].reply == whole[row.context_chars:row.context_chars + row.reply_chars]
    report = {r.conv_id: r for r in chat.chat_report(df).collect()}
    assert report[1].loss_chars == 8 and report[1].n_examples == 2 and report[2].n_turns == 1
    assert chat.chat_report(df.where("false")).count() == 0


def test_every_example_holds_its_whole_context(spark):
    turns = [(1, 1, "user", "a"), (1, 2, "assistant", "b"), (1, 3, "user", "c"), (1, 4, "assistant", "d"), (1, 5, "user", "e"), (2, 1, "user", "f")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    said = ["<|user|>a<|end|>\n<|assistant|>b<|end|>\n", "<|user|>c<|end|>\n<|assistant|>d<|end|>\n", "<|user|>e<|end|>\n", "<|user|>f<|end|>\n"]
    examples = {(r.conv_id, r.place): r.example for r in chat.chat_examples(df).where("example is not null").collect()}
    assert examples == {(1, 2): said[0], (1, 4): said[0] + said[1], (1, 5): "".join(said[:3]), (2, 1): said[3]}
    report = {r.conv_id: r for r in chat.chat_report(df).collect()}
    assert report[1].formatted_chars == sum(len(text) for (conv_id, _), text in examples.items() if conv_id == 1)
    assert report[1].turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for conv_id, _, role, text in turns if conv_id == 1).encode()).hexdigest()
    assert report[1].loss_sha256 == hashlib.sha256(b"bd").hexdigest() and report[2].loss_chars == 0

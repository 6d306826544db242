"""Ranked search against scores computed text by text; the texts are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from lakeshore.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, items, k: int) -> set[tuple]:
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(size > 0 for size in sizes), sum(sizes)
    held = Counter(term for _, c in counted for term in c)
    ranks = set()
    for item_id in {item_id for item_id, _ in items}:
        wanted = {term for own, text in items if own == item_id for term in terms(text)}
        scores = []
        for (doc_id, c), size in zip(counted, sizes):
            norm = 50 + 50 * size * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in wanted if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        ranks |= {(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])}
    return ranks


def test_ranks_match_plain_scores(spark):
    pick = np.random.default_rng(4)
    words = [f"w{k}" for k in range(60)] + ["Éa", "ÉA", "x_y", "B-C"]
    text = lambda n: " ".join(words[int(k)] for k in pick.zipf(1.4, n) % len(words))
    docs = [(k, text(int(n))) for k, n in enumerate(pick.integers(0, 60, 400))]
    docs += [(1000 + k, "w1 W2, w3") for k in range(90)] + [(None, "w1 w2"), (2000, None), (2001, "?!"), (2002, "w5 " * 3000), (2002, "w5 " * 3000)]
    items = [(k, text(12)) for k in range(20)] + [(7, "w9 extra"), (None, "w1 w2 w3"), (50, None), (51, "..."), (52, "nowhere")]
    found = ranking.rank_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                                   spark.createDataFrame(items, "item_id long, text string"), 30)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_ranks(docs, [i for i in items if i[1]], 30)


def test_nothing_to_rank(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank_documents(none, items).count() == 0
    assert ranking.rank_documents(none, items.where("false")).count() == 0


def test_small_blocks_change_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"w{k % 7} w{k % 3} w{k}") for k in range(50)], "doc_id long, text string")
    items = spark.createDataFrame([(k, f"w{k} w{k + 1}") for k in range(9)], "item_id long, text string")
    whole = {tuple(r) for r in ranking.rank_documents(docs, items, 5).collect()}
    monkeypatch.setattr(ranking, "BLOCK_BYTES", 20)
    assert {tuple(r) for r in ranking.rank_documents(docs, items, 5).collect()} == whole

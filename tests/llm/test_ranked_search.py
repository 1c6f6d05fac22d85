"""Ranked search against scoring every pair."""

from __future__ import annotations

import math
import random
import re

from lakeshape.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    split = [(doc_id, terms(text)) for doc_id, text, *_ in docs]
    holding = [words for _, words in split if words]
    count, total = len(holding), sum(map(len, holding))
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, words in split:
            score = 0
            for term in terms(text) if words else ():
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in other for other in holding) + 1)))
                m = 100 - 75 + (75 * len(words) * count) // total
                score += weight * ((1_000_000_000 * words.count(term)) // (1000 * words.count(term) + 8 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return found


def test_ranks_match_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 9)
    monkeypatch.setattr(ranked_search, "DOCUMENTS", (12, 3))
    monkeypatch.setattr(ranked_search, "ITEMS", (4, 2, 1))
    monkeypatch.setattr(ranked_search, "COLUMNS", 5)
    monkeypatch.setattr(ranked_search, "GROUP_BYTES", 3000)
    monkeypatch.setattr(ranked_search, "FIRST_PART", 3)
    made = random.Random(9)
    words = ["".join(made.choices("abcdeé", k=made.randrange(1, 4))) for _ in range(120)]

    def text(most: int) -> str:
        return made.choice([" ", ", ", "-"]).join(made.choices(words, range(1, 121), k=made.randrange(1, most)))

    docs = [(i, text(60).upper(), "x") for i in range(250)]
    docs += [(300 + i, docs[i % 4][1], "x") for i in range(40)]  # ties
    docs += [(None, docs[0][1], "x"), (400, None, None), (401, "", ""), (402, "?!", "x"), (403, "word " * 3000, "x")]
    items = [(i, text(12)) for i in range(25)] + [(30, docs[0][1]), (31, "unknownterm"), (32, ""), (33, None), (34, "word word b")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3)
    found = ranked_search.rank_documents(frame, spark.createDataFrame([*items, items[0]], "item_id long, text string"), 5).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(docs, items, 5))
    assert ranked_search.rank_documents(frame.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_search.rank_documents(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0

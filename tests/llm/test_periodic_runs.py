"""Periodic runs against a search of every start and period."""

from __future__ import annotations

import random

import numpy as np

from lakeshape.llm.periodic_runs import collapse_runs, find_runs, most_repeated


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every longest stretch for every period, without those that have a smaller period too."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period):
                run = words[start : start + length]
                if not any(run[q:] == run[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found)


def test_runs_match_brute_force():
    made = random.Random(3)
    seen = 0
    for case in range(400):
        words = [made.randrange(1 + case % 4) for _ in range(made.randrange(30))]
        while len(words) < 40 + case:
            block = [made.randrange(2 + case % 5) for _ in range(made.randrange(1, 60))]
            words += (block * made.randrange(1, 7))[: made.randrange(1, 400)]
        runs = find_runs(np.array(words))
        assert runs == brute_force(words)
        seen += len(runs)
    assert seen > 400


def test_one_repeated_word_takes_linear_time():
    assert find_runs(np.zeros(3_000_000, np.int64)) == [(0, 3_000_000, 1)]


def test_texts_keep_one_period_of_each_run(spark):
    song = "la li lu le"
    rows = [
        (1, "start " + f"{song}\n" * 8 + "end", "x"),
        (1, "start " + f"{song}\n" * 8 + "end", "x"),
        (2, " ".join([song] * 5), "x"),  # 20 words are too few
        (3, None, None),
        (None, "", None),
        (4, " ".join(["a b c d e f g h i"] * 3 + ["No"] * 30), "x"),
    ]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).withColumn("most", most_repeated("runs")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 6
    assert by_id[1].collapsed == f"start {song} end" and by_id[1].runs == [(1, 32, 4)]
    assert by_id[2].collapsed == " ".join([song] * 5) and by_id[2].most is None
    assert by_id[3].collapsed == by_id[None].collapsed == "" and by_id[3].runs == []
    assert by_id[4].collapsed == "a b c d e f g h i No" and by_id[4].most == (27, 30, 1)
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Removed lines against a comparison of every stretch of lines with every other."""

from __future__ import annotations

import random
from collections import defaultdict

from lakeshape.llm.line_dedup import drop_repeated_runs


def brute_force(rows: list[tuple], min_words: int) -> dict[tuple, str | None]:
    """What each text keeps when every stretch of ``min_words`` words stays only where it stands first."""
    texts = {(doc_id is None, doc_id or 0, text): [(i, line) for i, line in enumerate(text.split("\n")) if line.split()] for doc_id, text, _ in rows if text}
    places = defaultdict(list)
    for key, lines in texts.items():
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                stretch = tuple(line for _, line in lines[start:end])
                if sum(len(line.split()) for line in stretch) >= min_words:
                    places[stretch].append((key[:2], key, start))
    gone = defaultdict(set)
    for stretch, copies in places.items():
        _, first_key, first = min(copies)
        for _, key, start in copies:
            kept = range(first, first + len(stretch)) if key == first_key else ()
            if (key, start) != (first_key, first):
                gone[key] |= {texts[key][at][0] for at in range(start, start + len(stretch)) if at not in kept}
    left = {}
    for doc_id, text, _ in rows:
        lost = gone.get((doc_id is None, doc_id or 0, text), ())
        left[doc_id, text] = text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in lost)
    return left


def test_overlapping_copies_match_brute_force(spark):
    made = random.Random(12)
    lines = ["", "a", "b b", "c c c", "d d", "e e e e"]
    for case in range(3):
        rows = [(i, "\n".join(made.choices(lines[: 4 + case], k=made.randrange(1, 14))), f"own {i}") for i in range(40)]
        rows += [(None, "\n".join(["b b", "c c c"] * 4), "no id"), (50, None, ""), (51, "", ""), (52, "a\n" * 9, "x")]
        found = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string, gone string"), 6).collect()
        expected = brute_force(rows, 6)
        assert sorted((repr(r.doc_id), r.text, r.gone) for r in found if r.text) == sorted((repr(i), expected[i, t], g) for i, t, g in rows if expected[i, t])
        assert len(found) == len(rows) and any(r.removed_lines for r in found)


def test_repeated_lines_keep_a_whole_first_copy(spark):
    line = " ".join(f"word{i}" for i in range(30))
    rows = [(1, "\n".join([line] * 4)), (2, f"other\n{line}\n{line}"), (None, "\n".join([line] * 4)), (None, "\n".join([line] * 4))]
    found = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, r.text) for r in found) == [(1, f"{line}\n{line}"), (2, "other"), (9, ""), (9, "")]

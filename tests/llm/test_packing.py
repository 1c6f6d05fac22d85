"""Packing: whole documents, full sequences, and ids as the tokenizer gives them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from lakeshape.llm import packing


def sequences_of(counts: dict[int, int], size: int) -> dict[int, list[tuple[int, int]]]:
    """Every sequence's pieces as offset and length, spelled out from the plan."""
    plan = packing.plan_sequences(counts, size).tolist()
    found = defaultdict(list)
    for i, (length, first, sequence, offset) in enumerate(plan):
        after = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
        for k in range(after - first):
            found[sequence + k].append((offset, length))
    return found


def best_fit_decreasing(counts: dict[int, int], size: int) -> int:
    gaps: list[int] = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fitting = [gap for gap in gaps if gap >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else size) - length)
    return len(gaps)


@pytest.mark.parametrize("shortest, longest", [(1, 60), (1, 200), (30, 70), (60, 150), (1, 3), (200, 200)])
def test_plans_hold_every_piece_and_need_few_sequences(shortest, longest):
    made = random.Random(longest)
    counts = Counter(made.choices(range(shortest, longest + 1), k=900))
    found = sequences_of(counts, 200)
    assert Counter(length for pieces in found.values() for _, length in pieces) == counts
    assert sorted(found) == list(range(len(found)))
    for pieces in found.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 200
    assert len(found) <= best_fit_decreasing(counts, 200)


def test_plans_grow_with_lengths_and_not_with_pieces():
    counts = {length: 10**9 + length for length in range(1, 2049)}
    assert len(packing.plan_sequences(counts, 2048)) < 20_000


def test_ids_equal_the_tokenizer(monkeypatch):
    path = packing.default_tokenizer_path()
    encoder, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "MAX_WORD_CACHE", 4000)  # forgets words all the time
    made = random.Random(5)
    signs = ["a", "B", "word", "Ab's", "'t", "7", "42", " ", "\n", "\x1c", "\xa0", ".", "?!", "é", "J̌", "é", "İ", "Σας", "日本", "😀", "\x01", "<|endoftext|>", "_", "ﬁ"]
    texts = ["", " ", *("".join(made.choices(signs, k=made.randrange(40))) for _ in range(400))]
    for i in range(0, len(texts), 20):
        for text, ids in zip(texts[i : i + 20], encoder.encode([text.encode() for text in texts[i : i + 20]]), strict=True):
            assert [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_documents_come_back_from_their_places(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_ROWS", 7)
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_path())
    made = random.Random(6)
    rows = [(i, " ".join(made.choices(["one", "Two", "three."], k=made.randrange(1, 70))), "x") for i in range(60)]
    rows += [(100, None, None), (101, "", ""), (None, "no id", "x"), (102, "the same", "x"), (102, "the same", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length string")
    found = packing.pack_documents(frame, size=32).collect()
    pieces = defaultdict(list)
    for r in sorted(found, key=lambda r: r.piece):
        assert len(r.token_ids) == r.length and (r.start == 32 * r.piece)
        pieces[r.doc_id] += r.token_ids
    for doc_id, text, _ in rows:
        times = 2 if doc_id == 102 else 1
        assert pieces[doc_id] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] * times
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    for (sequence, offset, length), after in zip(places, [*places[1:], (None, 0, 0)], strict=True):
        assert offset + length <= 32 and (after[1] == offset + length if after[0] == sequence else after[1] == 0)
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

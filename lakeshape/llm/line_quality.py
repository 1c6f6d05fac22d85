"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are simple shape features of the line and of
the lines before and after it; moving from one label to the other has a cost, so a run of odd
lines is judged as a run. The forward-backward recursion gives each line's probability of being
good, and the average of these, weighted by line length, is the document's quality.

The field is trained in numpy on a bounded sample of labelled documents, whose
lines all take the document's label.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.labelled import best_cut, sample_documents

PER_CLASS = 2_000
CUT = 0.7  # the score from which a document counts as good
CHUNK = 4_000_000  # bytes of text described at once

# Kinds of bytes: letters, capitals, digits, white space, sentence marks, other ASCII marks.
_KINDS = np.zeros(256, np.int64)
for _i, _chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", ".,;:!?'\"-()", "#$%&*+/<=>@[\\]^_`{|}~"), 1):
    _KINDS[list(_chars.encode())] = _i
SHAPES = 9  # features of one line


def line_features(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line that isn't blank, and the document each belongs to."""
    rows, owners = [], []
    for i, text in enumerate(documents):
        for line in text.split(b"\n"):
            if found := line.split():
                rows.append((line, len(found), len(set(found)), found.count(found[0]), len(max(found, key=len))))
                owners.append(i)
    if not rows:
        return np.zeros((0, 3 * SHAPES + 1)), np.zeros(0), np.zeros(0, np.int64)
    sizes = np.array([len(r[0]) for r in rows])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    kinds = _KINDS[np.frombuffer(b"".join(r[0] for r in rows), np.uint8)]
    capitals, digits, blanks, stops, marks = (np.add.reduceat(kinds == k, starts, dtype=np.int64) / sizes for k in range(1, 6))
    count, distinct, first, longest = np.array([r[1:] for r in rows], float).T
    shape = np.stack(
        [
            np.minimum(capitals * 4, 2),
            np.minimum(digits * 5, 2),
            np.minimum(marks * 8, 2),
            np.minimum(stops * 8, 2),
            np.minimum(blanks * 4, 2),
            np.where(count >= 8, 1 - distinct / count, 0) * 2,
            np.where(count >= 8, first / count, 0) * 2,
            np.log1p(count) / 4,
            np.minimum(longest / 30, 2),
        ],
        1,
    )
    owners = np.array(owners)
    same = (owners[1:] == owners[:-1])[:, None]
    before, after = np.zeros_like(shape), np.zeros_like(shape)
    before[1:] = shape[:-1] * same
    after[:-1] = shape[1:] * same
    return np.concatenate([shape, before, after, np.ones((len(shape), 1))], 1), sizes.astype(float), owners


class LineField:
    """Linear-chain field with the labels bad (0) and good (1)."""

    def __init__(self):
        self.weights = np.zeros(3 * SHAPES + 1)  # how much a feature speaks for good
        self.moves = np.zeros((2, 2))
        self.slope, self.offset = 4.0, 0.0  # from average to score

    def marginals(self, features: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected count of each pair of neighbouring labels."""
        n = len(features)
        if not n:
            return np.zeros(0), np.zeros((2, 2))
        odds = np.clip(features @ self.weights, -30, 30)
        seen = np.stack([np.exp(-odds / 2), np.exp(odds / 2)], 1)
        move = np.exp(self.moves)
        first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        sizes = np.diff(np.append(first, n))
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        ahead, back = np.empty((n, 2)), np.ones((n, 2))
        for t, k in enumerate(active):
            at = first[:k] + t
            now = seen[at] * (ahead[at - 1] @ move if t else 1)
            ahead[at] = now / now.sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            behind = seen[at] * back[at]
            both = ahead[at - 1][:, :, None] * move * behind[:, None, :]
            pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
            behind = behind @ move.T
            back[at - 1] = behind / behind.sum(1, keepdims=True)
        joint = ahead * back
        return joint[:, 1] / joint.sum(1), pairs

    def fit(self, documents: list[bytes], labels: np.ndarray, steps: int = 300) -> None:
        """Gradient ascent (Adam) on the likelihood of the lines' labels, then the link from average to score."""
        features, sizes, owners = line_features(documents)
        if not len(features) or len(set(labels.tolist())) < 2:
            return
        marks = labels[owners]
        same = owners[1:] == owners[:-1]
        seen = np.zeros((2, 2))
        np.add.at(seen, (marks[:-1][same].astype(int), marks[1:][same].astype(int)), 1)
        state = [np.zeros(len(self.weights) + 4) for _ in range(3)]
        state[0][:-4] = self.weights
        for step in range(1, steps + 1):
            good, pairs = self.marginals(features, owners)
            rise = np.concatenate([features.T @ (marks - good), (seen - pairs).ravel()]) / len(features) - 1e-4 * state[0]
            state[1] = 0.9 * state[1] + 0.1 * rise
            state[2] = 0.99 * state[2] + 0.01 * rise**2
            state[0] = state[0] + 0.1 * (state[1] / (1 - 0.9**step)) / (np.sqrt(state[2] / (1 - 0.99**step)) + 1e-8)
            self.weights, self.moves = state[0][:-4], state[0][-4:].reshape(2, 2)
        average = self._average(features, sizes, owners, len(documents))
        self.slope = 6.0
        self.offset = float(np.log(CUT / (1 - CUT))) - self.slope * best_cut(average, labels)

    def _average(self, features: np.ndarray, sizes: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
        good, _ = self.marginals(features, owners)
        total = np.bincount(owners, sizes, count)
        return np.where(total > 0, np.bincount(owners, sizes * good, count) / np.maximum(total, 1), 0.0)

    def scores(self, documents: list[bytes]) -> np.ndarray:
        """0 to 1; a text without a line has no good line."""
        average = self._average(*line_features(documents), len(documents))
        return 1 / (1 + np.exp(-(self.slope * average + self.offset)))


def train_field(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> LineField:
    """A field fitted to at most ``per_class`` documents of each label in ``labels.quality``. With fewer
    than two labels it stays neutral."""
    rows = sample_documents(docs, labels, "quality", per_class).collect()
    field = LineField()
    field.fit([row.text.encode() for row in rows], np.array([row.label for row in rows], float))
    return field


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """``docs`` with ``line_quality``: 0 to 1, where ``CUT`` and more counts as good.

    Whole texts are scored where they are read and nothing is shuffled. Null and empty texts get the
    lowest score. Other columns and repeated rows pass through; a column named
    ``line_quality`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        out, group, size = [np.empty(0)], [], 0
        for text in column:
            group.append((text or "").encode("utf-8", "replace"))
            size += len(group[-1])
            if size > CHUNK:
                out.append(shared.value.scores(group))
                group, size = [], 0
        if group:
            out.append(shared.value.scores(group))
        return pd.Series(np.concatenate(out))

    return docs.drop("line_quality").withColumn("line_quality", score(docs["text"].cast("string")))

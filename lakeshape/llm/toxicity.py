"""Toxicity scores from a small convolutional text classifier.

A word's vector is the sum of hashed vectors: of the word and of its first letters, so
that unseen forms of a known stem still count. Filters one, two and three words wide slide over
the text, each keeps its strongest response anywhere in the text, and a logistic layer
turns the responses into a score. The network is trained in numpy on a bounded sample
of labelled documents. Part of the sample is kept back to set the threshold of
each language, which is guessed from the function words of the text itself; scores are shifted
so that the threshold always lies at 0.5.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.labelled import best_cut, sample_documents
from lakeshape.llm.words import Numbered, bound_batches, release_memory, texts, words

BUCKETS, SIZE = 2**15, 12
WIDTHS, FILTERS = (1, 2, 3), 8
PER_CLASS = 2_000
EPOCHS, STEPS = 12, 2_500  # over the sample as often as the first says, and longer if that gives fewer steps
DECAY = 2e-4  # vectors that nothing pushes shrink by this share a step
FALSE_WEIGHT = 5.0  # losing a clean text costs this much more than keeping a toxic one
MIN_TEXTS = 3  # hashed vectors learn from words that occur in this many texts of the sample
CHUNK = 100_000  # tokens convolved at once

# Common function words, by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was with",
    "fr": "le la les des est une du et dans que qui",
    "de": "der die das und ist den von mit ein nicht zu",
    "es": "el los las del que y en por una con se",
}
LANGUAGES = ["", *FUNCTION_WORDS]


def _pieces(word: bytes) -> tuple[int, int, int]:
    """Rows of the hashed vectors of the word, its first four and its first five bytes."""
    return zlib.crc32(word) % BUCKETS, zlib.crc32(word[:4], 1) % BUCKETS, zlib.crc32(word[:5], 2) % BUCKETS


def language_of(found: list[bytes]) -> int:
    """Index in ``LANGUAGES`` of the language with most function words in the text; 0 without any."""
    seen = Counter(filter(_KNOWN.__contains__, found))
    counts = [0, *(sum(seen[word.encode()] for word in listed.split()) for listed in FUNCTION_WORDS.values())]
    return counts.index(max(counts))


_KNOWN = {word.encode() for listed in FUNCTION_WORDS.values() for word in listed.split()}


class ConvolutionalClassifier:
    """Hashed word vectors, filters of several widths, maximum over the text, logistic output."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.vectors = random.normal(0, 0.01, (BUCKETS + 1, SIZE)).astype(np.float32)
        self.filters = [random.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.weights = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias = -1.0
        self.shift = np.zeros(len(LANGUAGES))

    def _responses(self, pieces: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """Responses (filters by tokens) for each width; a filter that would cross into the next text gives 0."""
        embedded = self.vectors[pieces].sum(1).T
        ends = np.append(starts[1:], len(ids))
        out = []
        for filters in self.filters:
            made = (filters[0].T @ embedded).take(ids, axis=1)
            for j in range(1, len(filters)):
                made[:, :-j] += (filters[j].T @ embedded).take(ids[j:], axis=1)
                made[:, np.maximum(ends - j, starts)] = 0
            out.append(made)
        return out

    def raw_scores(self, documents: list[list[bytes]]) -> np.ndarray:
        """Log-odds of each document, before the shift by language."""
        out = np.full(len(documents), self.bias)
        number, filled, ids = Numbered(), [], []
        for i, found in enumerate(documents):
            if found:
                filled.append(i)
                ids.append(number(found))
        if filled:
            starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])[:-1]])
            pieces = np.array([_pieces(w) for w in number.ids], np.int64)
            made = self._responses(pieces, np.concatenate(ids), starts)
            best = np.concatenate([np.maximum.reduceat(m, starts, axis=1) for m in made]).T
            out[filled] += np.maximum(best, 0) @ self.weights
        return out

    def fit(self, documents: list[list[bytes]], labels: np.ndarray, rate: float = 0.1) -> None:
        """AdaGrad steps over small groups of documents; only the strongest place of a filter learns."""
        number = Numbered()
        ids = [number(found) for found in documents]
        pieces = np.array([_pieces(w) for w in number.ids] or np.zeros((0, 3)), np.int64)
        uses = np.bincount(np.concatenate([np.unique(pieces[np.unique(x)]) for x in ids if len(x)] or [[0]]).astype(int), minlength=BUCKETS + 1)
        pieces[uses[pieces] < MIN_TEXTS] = BUCKETS  # a row that never learns
        random = np.random.default_rng(3)
        past = [np.full_like(x, 0.01) for x in (self.vectors, *self.filters, self.weights)]
        past_bias = 0.01
        usable = [i for i, x in enumerate(ids) if len(x)]
        groups = max(1, len(usable) // 16)
        for _ in range(max(EPOCHS, STEPS // groups) if usable else 0):
            for batch in np.array_split(random.permutation(usable), groups):
                own, tokens = np.unique(np.concatenate([ids[i] for i in batch]), return_inverse=True)
                starts = np.concatenate([[0], np.cumsum([len(ids[i]) for i in batch])[:-1]])
                ends = np.append(starts[1:], len(tokens))
                made = self._responses(pieces[own], tokens, starts)
                places = [np.stack([a + m[:, a:b].argmax(1) for a, b in zip(starts, ends, strict=True)]) for m in made]
                best = np.concatenate([m[np.arange(FILTERS), p] for m, p in zip(made, places, strict=True)], 1)
                pooled = np.maximum(best, 0)
                error = 1 / (1 + np.exp(-(pooled @ self.weights + self.bias))) - labels[batch]
                down = (error[:, None] * self.weights * (best > 0)).astype(np.float32)
                step = pooled.T @ error / len(batch) + 1e-4 * self.weights
                past[-1] += step**2
                self.weights -= (rate * step / np.sqrt(past[-1])).astype(np.float32)
                past_bias += error.mean() ** 2
                self.bias -= rate * error.mean() / math.sqrt(past_bias)
                vector_steps = np.zeros((len(own), SIZE), np.float32)
                for k, (filters, place) in enumerate(zip(self.filters, places, strict=True)):
                    part = down[:, k * FILTERS : (k + 1) * FILTERS] / len(batch)
                    for j in range(len(filters)):
                        inside = place + j < ends[:, None]
                        at = tokens[np.minimum(place + j, len(tokens) - 1)]
                        gain = part * inside
                        vectors = self.vectors[pieces[own[at]]].sum(2)
                        change = np.einsum("df,dfs->sf", gain, vectors)
                        np.add.at(vector_steps, at, gain[..., None] * filters[j].T[None])
                        past[1 + k][j] += change**2
                        filters[j] -= rate * change / np.sqrt(past[1 + k][j])
                touched = np.flatnonzero(np.abs(vector_steps).sum(1))
                for column in range(pieces.shape[1]):
                    rows = pieces[own[touched], column]
                    np.add.at(past[0], rows, vector_steps[touched] ** 2)
                    np.subtract.at(self.vectors, rows, rate * vector_steps[touched] / np.sqrt(past[0][rows]))
                self.vectors *= 1 - DECAY
                self.vectors[BUCKETS] = 0

    def calibrate(self, documents: list[list[bytes]], labels: np.ndarray) -> None:
        """Shift each language so that 0.5 splits its labelled documents with the smallest weighted error rates.

        Languages with under 20 documents of either label take the threshold of all.
        """
        raw = self.raw_scores(documents)
        language = np.array([language_of(found) for found in documents])
        self.shift[:] = -best_cut(raw, labels, FALSE_WEIGHT)
        for i in range(len(LANGUAGES)):
            own = language == i
            if min((labels[own] == 1).sum(), (labels[own] == 0).sum()) >= 20:
                self.shift[i] = -best_cut(raw[own], labels[own], FALSE_WEIGHT)

    def scores(self, documents: list[list[bytes]]) -> np.ndarray:
        raw = self.raw_scores(documents) + self.shift[[language_of(found) for found in documents]]
        return 1 / (1 + np.exp(-np.clip(raw, -60, 60)))


def train_classifier(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ConvolutionalClassifier:
    """A classifier fitted to at most ``per_class`` documents of ``docs`` of each label in
    ``labels.toxic``. With fewer than two labels it scores every text the same."""
    rows = sample_documents(docs, labels, "toxic", per_class).collect()
    documents = [words(row.text.encode()) for row in rows]
    marks = np.array([row.label for row in rows], float)
    model = ConvolutionalClassifier()
    kept_back = np.arange(len(rows)) % 4 == 0
    if len(set(marks.tolist())) == 2:
        model.fit([d for d, k in zip(documents, kept_back, strict=True) if not k], marks[~kept_back])
        model.calibrate([d for d, k in zip(documents, kept_back, strict=True) if k], marks[kept_back])
    del rows, documents
    release_memory()
    return model


def score_toxicity(docs: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """``docs`` with ``toxicity``: 0 to 1, where 0.5 and more counts as toxic.

    Whole texts are scored where they are read, nothing is shuffled, and only the text enters
    the score. Null and empty texts get the score of a text without any signal. Other
    columns and repeated rows pass through; a column named ``toxicity`` is replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        out, group, size = [], [], 0
        for text in column:
            found = words((text or "").encode("utf-8", "replace"))
            group.append(found)
            size += len(found)
            if size > CHUNK:
                out.append(shared.value.scores(group))
                group, size = [], 0
        out.append(shared.value.scores(group) if group else np.empty(0))
        return pd.Series(np.concatenate(out))

    return docs.drop("toxicity").withColumn("toxicity", score(docs["text"].cast("string")))

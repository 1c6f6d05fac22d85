"""Stretches of a text that repeat the same few words over and over.

A run is a longest stretch of words in which words ``period`` apart are equal, ``period`` being the smallest such
distance. It is found by seed and extension. A run of at least ``MIN_WORDS`` words and three periods equals itself,
shifted by its period, over a guaranteed number of words, so it holds a seed: two places with the same k-gram, one period
apart. K-grams of that length are indexed, and each place is paired with the next one in the same text. As a
k-gram is no shorter than the periods looked for with it, no place in between can hide a seed, and none belongs
to a multiple of the period. Longer periods guarantee longer overlaps and have longer k-grams, which can only
repeat where the shorter ones did. A seed is extended both ways, and a table holds for each
distance how far the text is covered, so that every run is extended once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.words import Numbered, map_texts, slices, texts

MIN_WORDS = 24
MIN_PERIODS = 3
GROUP_BYTES = 4 << 20  # texts that are searched together


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two neighbouring parts."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _equal_words(words: np.ndarray, place: int, lag: int) -> int:
    """How many words from ``place`` on equal those ``lag`` later."""
    count, step = 0, 64
    while True:
        later = words[place + lag + count : place + lag + count + step]
        other = np.flatnonzero(words[place + count : place + count + len(later)] != later)
        if len(other) or len(later) < step:
            return count + int(other[0] if len(other) else len(later))
        count, step = count + step, step * 2


def _seeds(words: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances of the next equal k-gram, for each length of k-gram."""
    width, hashes = 1, _mix(words.astype(np.uint64), np.uint64(1))
    while 2 * width <= size:
        hashes, width = _mix(hashes[:-width], hashes[width:]), 2 * width
    if width < size:
        hashes = _mix(hashes[: width - size], hashes[size - width :])
    places, shortest = np.arange(len(hashes)), 0
    while len(places):
        order = places[np.argsort(hashes[places], kind="stable")]
        equal = hashes[order[1:]] == hashes[order[:-1]]
        first, lags = order[:-1][equal], (order[1:] - order[:-1])[equal]
        fitting = (lags > shortest) & (lags <= size)
        yield first[fitting], lags[fitting]
        repeated = np.zeros(len(hashes), bool)
        repeated[first] = repeated[order[1:][equal]] = True
        hashes = _mix(hashes[:-size], hashes[size:])
        places = np.flatnonzero(repeated[: len(hashes)])
        shortest, size = size, 2 * size


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of every run in a sequence of word numbers, by start and period."""
    size = min(max(min_words - period, (MIN_PERIODS - 1) * period) for period in range(1, min_words + 1))
    found = []
    if len(words) < min_words:
        return found
    for places, lags in _seeds(words, size):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        fresh = np.ones(len(places), bool)
        fresh[1:] = (places[1:] != places[:-1] + 1) | (lags[1:] != lags[:-1])
        covered: dict[int, int] = {}
        for place, lag in zip(places[fresh].tolist(), lags[fresh].tolist(), strict=True):
            if place < covered.get(lag, 0):
                continue
            end = place + _equal_words(words, place, lag)
            # backwards is forwards in the mirrored sequence
            start = place - _equal_words(words[::-1], len(words) - place - lag, lag)
            covered[lag] = end
            length = end + lag - start
            if length >= max(min_words, MIN_PERIODS * lag):
                found.append((start, length, lag))
    return sorted((start, length, period) for start, length, period in found)


def _search(batch: list[bytes], min_words: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs and remaining text of each of a group of texts, which are searched as one sequence."""
    number = Numbered()
    split = [text.split() for text in batch]
    parts, starts, total = [], [], 0
    for i, words in enumerate(split):
        starts.append(total)
        parts += [number(words), np.array([-1 - i])]  # no other text has this word
        total += len(words) + 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in batch]
    found = find_runs(np.concatenate(parts), min_words)
    for (start, length, period), text in zip(found, np.searchsorted(starts, [run[0] for run in found], "right") - 1, strict=True):
        runs[text].append((start - starts[text], length, period))
    for words, own in zip(split, runs, strict=True):
        if own:
            edges = np.zeros(len(words) + 1, np.int64)
            for start, length, period in own:
                edges[start + period] += 1
                edges[start + length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        yield own, b" ".join(words).decode("utf-8", "replace")


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of each row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of the runs of at least ``min_words`` words and three
    periods, by start and period. ``collapsed`` has the words left when every run keeps only its first period, joined by
    a space; words are what stands between spaces, tabs and line breaks. A null or empty text has no runs and an
    empty rest. Repeated rows and null ids are treated like any other row; other columns are left out. Every text is
    searched where it is read, so nothing is shuffled, in time that grows with its length.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = texts(batch.column("text"))
            for start, end in slices(read, GROUP_BYTES):
                runs, collapsed = zip(*_search(read[start:end], min_words), strict=True)
                lists = pa.array([[dict(zip(("start", "length", "period"), one, strict=True)) for one in own] for own in runs], pa.list_(run))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], lists, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    schema = f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_texts(docs.select("doc_id", F.col("text").cast("string").alias("text")), search, schema)


def most_repeated(runs: Column | str) -> Column:
    """The run with the most periods; the first one, then the one with the smaller period, of equals. Null without runs."""

    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.reduce(runs, none, better)

"""The documents that match each of many items best, by a search over two trees.

A document's score for an item adds up, over the item's terms, the term's rarity times how much of the document it
makes up. Both sides are trees: documents in groups of groups, and items too. A group holds for each term the most that any
of its members has. The product of two groups is thus no less than any score between their members. Where it
stays below the weakest of the best scores that the group's items have so far, all these pairs are passed over
at once. What is left at the leaves is scored exactly, so the result is that of scoring every pair.

Items are searched in blocks of a bounded size, and each block reads the documents as they lie. A first search in a small
part of them gives scores that the best documents reach at least; what tasks send on to be merged stays
few thereby, however many tasks there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.llm.words import map_texts, slices, texts
from lakeshape.session import materialize, run_dir

BLOCK_ITEMS = 256
BLOCK_BYTES = 1 << 20
FIRST_PART = 64  # one document in this many is searched first
GROUP_BYTES = 4 << 20  # texts in the root of a tree
DOCUMENTS = (256, 32)  # documents in a group below the root, and in a leaf
ITEMS = (16, 4, 1)  # items in the groups that a root, a group and a leaf are compared with
COLUMNS = 4096  # terms that are multiplied at once
NO_ID = np.iinfo(np.int64).max  # sorts a document without id last

# Letters and digits of ASCII, in lower case, and all bytes of other characters belong to terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class _Table:
    """Rows of (column, value) pairs, which are cheap to take out by column range."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, count: int) -> None:
        self.rows, self.columns, self.values = rows, columns, values
        self.starts = np.searchsorted(rows, np.arange(count + 1))

    def grouped(self, groups: np.ndarray, count: int) -> _Table:
        """One row per group, with the greatest value of each column."""
        members = groups[self.rows]
        order = np.lexsort((self.columns, members))
        members, columns, values = members[order], self.columns[order], self.values[order]
        first = np.flatnonzero(np.r_[True, (np.diff(members) != 0) | (np.diff(columns) != 0)]) if len(order) else order
        return _Table(members[first], columns[first], np.maximum.reduceat(values, first) if len(first) else values, count)


def _vectors(read: list[bytes], numbers: dict[bytes, int]) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each text has, and text, number and occurrences of each term in ``numbers``."""
    found, lengths = [], []
    for text in read:
        words = terms(text)
        lengths.append(len(words))
        found.append(np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words)))
    size = len(numbers) + 1
    pairs = np.repeat(np.arange(len(read)), lengths) * size + np.concatenate([*found, np.empty(0, np.int64)]) + 1
    pairs, times = np.unique(pairs[pairs % size > 0], return_counts=True)
    return lengths, pairs // size, pairs % size - 1, times


class _ItemTree:
    """Items with their weighted terms, in groups of similar ones, and the best documents found for each."""

    def __init__(self, weighted: list[dict[int, int]], best: int, floors: np.ndarray) -> None:
        # items with the same heaviest term stand together
        self.order = np.array(sorted(range(len(weighted)), key=lambda i: (max((w, t) for t, w in weighted[i].items()), i)))
        entries = [(row, term, weight) for row, i in enumerate(self.order) for term, weight in sorted(weighted[i].items())]
        rows, columns, values = (np.array(part) for part in zip(*entries, strict=True))
        # sums of products stay exact in floating point up to 2 ** 53, and are far faster than in integers
        exact = max(sum(w.values()) for w in weighted) * 1_000_000 < 2**53
        single = _Table(rows, columns, values.astype(np.float64 if exact else np.int64), len(weighted))
        self.levels = []
        for size in ITEMS:
            groups = np.arange(len(weighted)) // size
            table = single.grouped(groups, groups[-1] + 1)
            by_term = np.argsort(table.columns, kind="stable")
            self.levels.append((groups, _Table(table.columns[by_term], table.rows[by_term], table.values[by_term], values.size and columns.max() + 1)))
        self.best = best
        self.floors = floors[self.order].astype(single.values.dtype)
        self.found = [np.empty(0, np.int64)] * 3  # item, score, document

    def reach(self, level: int) -> np.ndarray:
        """The weakest score that can still matter to each group."""
        groups, _ = self.levels[level]
        return np.minimum.reduceat(self.floors, np.flatnonzero(np.r_[True, np.diff(groups) != 0]))

    def weights(self, level: int, columns: np.ndarray) -> np.ndarray:
        """Weight of each of ``columns`` in each group."""
        groups, table = self.levels[level]
        dense = np.zeros((len(columns), groups[-1] + 1), table.values.dtype)
        counts = table.starts[columns + 1] - table.starts[columns]
        row = np.repeat(np.arange(len(columns)), counts)
        entry = np.arange(len(row)) + np.repeat(table.starts[columns] - np.cumsum(counts) + counts, counts)
        dense[row, table.columns[entry]] = table.values[entry]
        return dense

    def add(self, items: np.ndarray, scores: np.ndarray, documents: np.ndarray) -> None:
        """Keep the best of these and what was found before, and raise the scores to reach."""
        items, scores, documents = (np.concatenate(pair) for pair in zip(self.found, (items, scores, documents), strict=True))
        order = np.lexsort((documents, -scores, items))
        items = items[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        self.found = [items[rank < self.best], *(part[order][rank < self.best] for part in (scores, documents))]
        last = rank == self.best - 1
        self.floors[items[last]] = np.maximum(self.floors[items[last]], scores[order][last])


def _search(tree: _ItemTree, shares: _Table, ids: np.ndarray) -> None:
    """Add the documents ``ids`` with their terms' ``shares`` to what ``tree`` has found."""
    hits: list[tuple[np.ndarray, ...]] = []

    def visit(level: int, first: int, last: int, open_items: np.ndarray) -> None:
        part = slice(shares.starts[first], shares.starts[last])
        columns, place = np.unique(shares.columns[part], return_inverse=True)
        if not len(columns):
            return
        leaf = level == len(ITEMS) - 1
        if leaf:
            dense = np.zeros((last - first, len(columns)), tree.floors.dtype)
            dense[shares.rows[part] - first, place] = shares.values[part]
            most = dense.max(0)
        else:
            most = np.zeros(len(columns), tree.floors.dtype)
            np.maximum.at(most, place, shares.values[part])
        blocks = [slice(start, start + COLUMNS) for start in range(0, len(columns), COLUMNS)]
        bounds = sum(most[block] @ tree.weights(level, columns[block]) for block in blocks)
        groups = tree.levels[level][0]
        passed = (bounds >= tree.reach(level)) & (bounds > 0)
        open_items = open_items & passed[groups]
        if not open_items.any():
            return
        if leaf:
            chosen = np.flatnonzero(open_items)
            scores = sum(dense[:, block] @ tree.weights(level, columns[block])[:, chosen] for block in blocks)
            document, item = np.nonzero((scores >= tree.floors[chosen]) & (scores > 0))
            hits.append((chosen[item], scores[document, item].astype(np.int64), ids[first + document]))
            return
        for start in range(first, last, DOCUMENTS[level]):
            visit(level + 1, start, min(start + DOCUMENTS[level], last), open_items)
        if level == len(ITEMS) - 2 and hits:
            tree.add(*(np.concatenate(part) for part in zip(*hits, strict=True)))
            hits.clear()

    visit(0, 0, len(ids), np.ones(len(tree.floors), bool))


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> dict[int, int]:
    """How many documents hold each of the terms; -1: documents with any term at all, -2: all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(numbers) + 2, np.int64)
        for batch in batches:
            read = texts(batch.column("text"))
            for start, end in slices(read, GROUP_BYTES):
                lengths, _, columns, _ = _vectors(read[start:end], numbers)
                held[:-2] += np.bincount(columns, minlength=len(numbers))
                held[-1] += sum(length > 0 for length in lengths)
                held[-2] += sum(lengths)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.where(term < len(numbers), term, term - len(held))), pa.array(held[term])], ["term", "documents"])

    counts = map_texts(docs.select("text"), count, "term long, documents long")
    return dict(counts.groupBy("term").agg(F.sum("documents")).collect())  # no more rows than the block has terms


def _rank_block(docs: DataFrame, items: pa.Table, best: int, folder: str) -> DataFrame | None:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` for a block of items."""
    split = [terms(text) for text in texts(items["text"].combine_chunks())]
    item_ids = items["item_id"].combine_chunks().take(pa.array([i for i, words in enumerate(split) if words], pa.int64()))
    split = [words for words in split if words]
    numbers = {term: i for i, term in enumerate(sorted({term for words in split for term in words}))}
    held = _count_terms(docs, numbers) if numbers else {}
    documents, total = held.get(-1, 0), held.get(-2, 0)
    if not documents:
        return None
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))]
    weighted: list[dict[int, int]] = [{} for _ in split]
    for item, words in zip(weighted, split, strict=True):
        for term in map(numbers.__getitem__, words):
            item[term] = item.get(term, 0) + weight[term]

    def search(floors: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = _ItemTree(weighted, best, floors)
            heaviest = np.array(weight)
            for batch in batches:
                read = texts(batch.column("text"))
                ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
                for start, end in slices(read, GROUP_BYTES):
                    lengths, rows, columns, times = _vectors(read[start:end], numbers)
                    relative = np.array([25 + 75 * length * documents // total for length in lengths])
                    share = 1_000_000_000 * times // (1000 * times + 8 * relative[rows])
                    # documents with the same heaviest term stand together
                    by_weight = np.lexsort((columns, share * heaviest[columns], rows))
                    last = by_weight[np.flatnonzero(np.r_[np.diff(rows) != 0, True])] if len(rows) else by_weight
                    top = np.full(len(lengths), -1)
                    top[rows[last]] = columns[last]
                    order = np.argsort(top, kind="stable")
                    place = np.argsort(order)[rows]
                    sort = np.argsort(place, kind="stable")
                    _search(tree, _Table(place[sort], columns[sort], share[sort], len(lengths)), ids[start:end][order])
            item, scores, found = tree.found
            position = pa.array(tree.order[item.astype(np.int64)])
            ids = pa.array(found, mask=found == NO_ID)
            yield pa.RecordBatch.from_arrays([position, item_ids.take(position), ids, pa.array(scores)], ["item", "item_id", "doc_id", "score"])

        return run

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    id_type = "string" if pa.types.is_string(item_ids.type) else "long"
    schema = f"item long, item_id {id_type}, doc_id long, score long"

    def ranked(part: DataFrame, floors: np.ndarray) -> DataFrame:
        return map_texts(part, search(floors), schema).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)

    floors = np.zeros(len(split), np.int64)
    first = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PART)) == 0)
    for row in ranked(first, floors).filter(F.col("rank") == best).select("item", "score").collect():  # one row per item
        floors[row.item] = row.score
    return materialize(ranked(docs, floors).select("item_id", "rank", "doc_id", "score"), folder)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``, ``items`` needs ``item_id`` (a whole number or text) and ``text``;
    other columns are left out. Terms are runs of ASCII letters and digits and of any characters beyond ASCII; only A-Z
    lose their case. Equal scores rank by ``doc_id``, null last. Documents that score nothing aren't listed, so an item without
    terms has no rows, nor has a null text. Repeated documents are ranked each, and repeated items count once.
    """
    folder = run_dir(docs.sparkSession, "ranked_search")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    key = "string" if items.schema["item_id"].dataType.simpleString() == "string" else "long"
    items = items.select(F.col("item_id").cast(key).alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null").distinct()
    items = materialize(items, f"{folder}/items")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(math.ceil(count / BLOCK_ITEMS), math.ceil(size / BLOCK_BYTES))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks or 1))
    ranked = [_rank_block(docs, items.filter(number == i).toArrow(), best, f"{folder}/block-{i}") for i in range(blocks)]
    ranked = [block for block in ranked if block is not None]
    if not ranked:
        return docs.sparkSession.createDataFrame([], f"item_id {key}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, ranked)

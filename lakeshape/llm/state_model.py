"""Language model with hidden states: which words follow depends on a latent state.

Every word belongs to a class: the most frequent words have one each, all others share
classes by their last letters. Hidden states emit classes, and a class emits its words by
their counts. Word counts, class totals and the expected counts of each Baum-Welch round are
taken over all training texts, inside the partitions, and summed by Spark. The scaled forward
recursion then gives the exact probability of each whole text.

Sizes on the driver and in each Python worker are fixed by ``HEAD`` (words looked up in
memory) and ``OWN`` + ``SHARED`` (classes); the counts of all rarer words stay in Spark and
are joined.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshape.llm.words import texts, words
from lakeshape.session import materialize, run_dir

HEAD = 120_000
OWN = 6_000
SHARED = 2_000
STATES = 8
SEGMENT = 256  # tokens of a text that training counts at once; scoring takes texts whole
CONTEXT = 48  # tokens before and after them that tell the state at the edges
START_TEXTS = 1_000  # texts that the first guess is fitted to, with up to START_TOKENS each
START_TOKENS = 1_024
FLUSH = 300_000
BRANCHES = 64  # groups of tasks whose counts are added up first


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - 2**63


def shared_class(word: bytes) -> int:
    """Class of a word without one of its own; class 0 is the end of a text."""
    return 1 + OWN + zlib.crc32(word[-3:]) % SHARED


def count_words(training: DataFrame) -> DataFrame:
    """``key``, ``word``, ``n`` of every distinct word of ``training.text``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            rows = [pa.array(map(word_key, seen), pa.int64()), pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(rows, ["key", "word", "n"])

        for batch in batches:
            for text in texts(batch.column("text")):
                seen.update(words(text))
                if len(seen) > FLUSH:
                    yield flush()
                    seen.clear()
        yield flush()

    rows = training.select("text").mapInArrow(tally, "key long, word binary, n long")
    return rows.groupBy("key", "word").agg(F.sum("n").alias("n"))


class Emitter:
    """What workers need to turn words into classes: the frequent words and the class totals."""

    def __init__(self, head: list, totals: list, tokens: int, kinds: int):
        self.spread = math.log10(tokens + kinds + 1)
        size = {c: math.log10(n + v + 1) for c, n, v in totals}
        self.inner = np.zeros(1 + OWN + SHARED)
        for c, value in size.items():
            self.inner[c] = value
        self.classes: dict[bytes, int] = {}
        self.gains: dict[bytes, float] = {}
        for i, (word, n) in enumerate(head):
            self.classes[word] = 1 + i if i < OWN else shared_class(word)
            self.gains[word] = math.log10(n + 1)


class _Model:
    """Probabilities of the hidden states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit  # emit: classes by states

    @staticmethod
    def guess(classes: np.ndarray, seed: int = 7) -> _Model:
        share = (np.bincount(classes.ravel()[classes.ravel() >= 0], minlength=1 + OWN + SHARED) + 0.1)[:, None]
        emit = share * np.random.default_rng(seed).uniform(0.5, 1.5, (len(share), STATES))
        move = np.full((STATES, STATES), 0.02 / STATES) + 0.98 * np.eye(STATES)
        return _Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(0))

    def expect(self, segments: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of starts, moves and emissions over padded ``segments`` (-1: no token), at the ``counted`` tokens."""
        steps = segments.T
        live = steps >= 0
        counted = counted.T
        seen = np.where(live[..., None], self.emit[steps], 1.0).astype(np.float32)
        move = self.move.astype(np.float32)
        ahead = np.empty(seen.shape, np.float32)
        now = self.start.astype(np.float32) * seen[0]
        for t in range(len(steps)):
            if t:
                now = (now @ move) * seen[t]
            now /= now.sum(1, keepdims=True)
            ahead[t] = now
        moves = np.zeros((STATES, STATES))
        back = np.ones_like(now)
        for t in range(len(steps) - 1, -1, -1):
            both = ahead[t] * back
            scale = both.sum(1, keepdims=True)
            if t:
                behind = seen[t] * back
                pair = ahead[t - 1] @ move
                norm = counted[t] / np.maximum((pair * behind).sum(1), 1e-30)
                moves += (ahead[t - 1] * norm[:, None]).T @ behind
                back = behind @ move.T
                back /= back.sum(1, keepdims=True)
            ahead[t] = both / scale
        used = steps[counted]
        weights = ahead[counted]
        emits = np.stack([np.bincount(used, weights[:, s], len(self.emit)) for s in range(STATES)], 1)
        return ahead[0][counted[0]].sum(0).astype(float), moves * self.move, emits

    @staticmethod
    def fit(starts: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> _Model:
        """Probabilities from expected counts; each state leans a little on the overall class shares."""
        overall = emits.sum(1, keepdims=True) + 0.01
        emits = emits + 20 * overall / overall.sum()
        return _Model((starts + 0.1) / (starts + 0.1).sum(), (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True), emits / emits.sum(0))

    def log10(self, classes: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each whole class sequence by the scaled forward recursion."""
        order = np.argsort([-len(c) for c in classes], kind="stable")
        sizes = np.array([len(classes[i]) for i in order])
        flat = np.concatenate([classes[i] for i in order]).astype(np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts longer than t
        total = np.zeros(len(order))
        now = np.tile(self.start, (len(order), 1))
        for t, n in enumerate(active):
            now = (now[:n] @ self.move if t else now[:n]) * self.emit[flat[first[:n] + t]]
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        out = np.empty(len(order))
        out[order] = total
        return out


def _segments(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Class sequences cut into padded rows (-1: no token), and which tokens of a row count.

    Every token counts in one row. The others are context, so only a text's first token is a start, and
    no move between neighbours is lost at a cut.
    """
    width = SEGMENT + 2 * CONTEXT
    rows, counted = [np.empty((0, width), np.int64)], [np.empty((0, width), bool)]
    for classes in sequences:
        begins = np.arange(0, len(classes), SEGMENT)[:, None]
        at = np.maximum(begins - CONTEXT, 0) + np.arange(width)
        inside = at < len(classes)
        rows.append(np.where(inside, classes[np.minimum(at, len(classes) - 1)].astype(np.int64), -1))
        counted.append(inside & (at >= begins) & (at < begins + SEGMENT))
    return np.concatenate(rows), np.concatenate(counted)


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(data, np.uint16) for data in column.to_pylist()]


def _train(encoded: DataFrame, rounds: int) -> _Model:
    """Baum-Welch over all training rows, from a start fitted to a bounded sample of them."""
    place = F.expr(f"cast(pmod(xxhash64(row_id, 1), (n_tokens - 1) div {START_TOKENS} + 1) as int)")  # anywhere in the text
    pieces = encoded.filter("training").select("row_id", F.substring("classes", place * 2 * START_TOKENS + 1, F.lit(2 * START_TOKENS)).alias("classes"))
    picked = pieces.orderBy(F.xxhash64("row_id")).limit(START_TEXTS).toArrow()
    sample, counted = _segments(_sequences(picked.column("classes")))
    model = _Model.guess(sample)
    for _ in range(25 if len(sample) else 0):
        model = _Model.fit(*model.expect(sample, counted))
    context = encoded.sparkSession.sparkContext
    names = ["branch", "part", "sums"]
    for _ in range(rounds if len(sample) else 0):
        shared = context.broadcast(pickle.dumps((model.start, model.move, model.emit)))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            here = _Model(*pickle.loads(shared.value))
            totals = [np.zeros_like(here.start), np.zeros_like(here.move), np.zeros_like(here.emit)]
            for batch in batches:
                rows, counted = _segments(_sequences(batch.column("classes")))
                for i in range(0, len(rows), 1024):
                    for total, more in zip(totals, here.expect(rows[i : i + 1024], counted[i : i + 1024]), strict=True):
                        total += more
            flat = np.concatenate([t.ravel() for t in totals])
            branch = TaskContext.get().partitionId() % BRANCHES
            sums = [p.tolist() for p in np.array_split(flat, 8)]
            yield pa.RecordBatch.from_arrays([pa.array([branch] * 8, pa.int32()), pa.array(range(8), pa.int32()), pa.array(sums, pa.list_(pa.float64()))], names)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for part, more in zip(batch.column("part").to_pylist(), batch.column("sums"), strict=True):
                    more = more.values.to_numpy()
                    sums[part] = sums[part] + more if part in sums else more
            rows = [pa.array([0] * len(sums), pa.int32()), pa.array(sums.keys(), pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(rows, names)

        schema = "branch int, part int, sums array<double>"
        partial = encoded.filter("training").select("classes").mapInArrow(expect, schema)
        found = partial.repartition("part", "branch").mapInArrow(add, schema).repartition(8, "part").mapInArrow(add, schema).collect()
        flat = np.concatenate([np.asarray(row.sums) for row in sorted(found, key=lambda row: row.part)])
        a, b = STATES, STATES + STATES * STATES
        model = _Model.fit(flat[:a], flat[a:b].reshape(STATES, STATES), flat[b:].reshape(-1, STATES))
        shared.unpersist()
    return model


def score_documents(docs: DataFrame, training: Column, rounds: int = 3) -> DataFrame:
    """log10 probability of every text of ``docs`` under a model learned from the rows where ``training`` holds.

    Returns ``doc_id``, ``held_out`` (not ``training``), ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (each token by its smoothed
    share alone) and ``score`` (the hidden-state model). A null text is empty and holds the end alone.
    Repeated rows each count and each get a result; other columns are left out. Without any training
    row every token is unknown.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "state_model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = materialize(count_words(rows.filter("training")), f"{folder}/counts")
    ends = rows.filter("training").count()
    head = [(bytes(r.word), r.n) for r in counts.orderBy(F.desc("n"), "key").limit(HEAD).collect()]
    own = spark.sparkContext.broadcast({word for word, _ in head[:OWN]})

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, v = np.zeros(1 + OWN + SHARED, np.int64), np.zeros(1 + OWN + SHARED, np.int64)
        for batch in batches:
            for word, c in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                if word not in own.value:
                    n[k := shared_class(word)] += c
                    v[k] += 1
        used = np.flatnonzero(v)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(n[used]), pa.array(v[used])], ["class", "n", "v"])

    classes = counts.select("word", "n").mapInArrow(totals, "class int, n long, v long").groupBy("class").agg(F.sum("n"), F.sum("v")).collect()
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + bool(ends)
    emitter = spark.sparkContext.broadcast(Emitter(head, classes, tokens, kinds))
    end_gain = math.log10(ends + 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = emitter.value
        class_of, gain_of = e.classes.get, e.gains
        for batch in batches:
            out: list[tuple] = []
            for text in texts(batch.column("text")):
                found = words(text)
                ids = [class_of(w, -1) for w in found]
                rare: list[int] = []
                if -1 in ids:
                    for i, k in enumerate(ids):
                        if k < 0:
                            ids[i] = shared_class(found[i])
                            rare.append(word_key(found[i]))
                    found = [w for w in found if w in gain_of]
                ids.append(0)
                sequence = np.array(ids, np.uint16)
                gains = np.fromiter(map(gain_of.__getitem__, found), float, len(found))
                grouped = np.fromiter(map(class_of, found), np.int64, len(found)) > OWN
                inner = gains[grouped].sum() - e.inner[sequence].sum()
                base = gains.sum() + end_gain - len(ids) * e.spread
                out.append((sequence.tobytes(), len(ids), len(found) + (end_gain > 0), base, inner, rare))
            kinds_ = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()))
            made = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds_, strict=True)] if out else [pa.array([], t) for t in kinds_]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("training"), *made], ["doc_id", "training", "classes", "n_tokens", "n_known", "base", "inner", "rare"])

    schema = "doc_id long, training boolean, classes binary, n_tokens long, n_known long, base double, inner double, rare array<long>"
    encoded = rows.mapInArrow(encode, schema).withColumn("row_id", F.monotonically_increasing_id())
    encoded = materialize(encoded, f"{folder}/classes")
    model = _train(encoded, rounds)
    shared = spark.sparkContext.broadcast((model.start, model.move, model.emit))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = _Model(*shared.value)
        for batch in batches:
            sequences = _sequences(batch.column("classes"))
            logs = here.log10(sequences) if sequences else []
            kept = batch.drop_columns(["classes"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(logs, pa.float64())], [*kept.schema.names, "latent"])

    scored = encoded.select("row_id", "doc_id", "training", "n_tokens", "n_known", "base", "inner", "classes").mapInArrow(
        forward, "row_id long, doc_id long, training boolean, n_tokens long, n_known long, base double, inner double, latent double"
    )
    rare = encoded.select("row_id", F.explode("rare").alias("key")).groupBy("row_id", "key").count()
    rare = rare.join(counts.select("key", "n"), "key").groupBy("row_id")
    rare = rare.agg(F.sum("count").alias("more"), F.sum(F.col("count") * F.log10(F.col("n") + 1)).alias("gain"))
    gain, more = F.coalesce("gain", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return scored.join(rare, "row_id", "left").select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + more).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + gain).alias("base_score"),
        (F.col("latent") + F.col("inner") + gain).alias("score"),
    )

"""Documents packed into token sequences of a fixed size, as few as possible.

Texts become token ids, and only what is longer than a sequence is cut. How pieces are combined depends
on their lengths alone, so the plan is made from the number of pieces of each length: a table no longer than
a sequence, whatever the number of documents. The plan takes the longest pieces first and looks up which one,
two or three other lengths fill the gap exactly, as long as pieces of these lengths are left. Where none do, the
longest piece that fits goes in and the rest of the gap is looked up again. A combination is used
for as many sequences as its pieces last, and pieces find their place by their number among those of equal length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshape.llm.words import map_texts, slices
from lakeshape.session import materialize, run_dir

SEQUENCE = 2048
MAX_WORD_CACHE = 96 << 20  # bytes of remembered words in each Python process
GROUP_BYTES = 4 << 20  # texts that are encoded together
BUCKET_ROWS = 1 << 18  # pieces that are numbered in one group
MARK = "\x01"
STOPS = b",.;:!?"
CASED = (b"\xcc", b"\xcd", b"<|")  # accents that join a letter in one case only, and special tokens


class WordEncoder:
    """Ids of texts, put together from remembered words: a tokenizer that splits at white space and between
    letters and other characters, and ignores case, gives a word the same ids in every text."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.held = 0
        self.mark = self._ids(MARK)
        if len(self.mark) != 1 or self._ids(f"A, {MARK} b\na") != [*self._ids("a"), *self._ids(","), *self.mark, *self._ids("b"), *self._ids("a")]:
            raise ValueError(f"{path}: ids of a word depend on its case or the text around it")
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        start = 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word.encode()] = ids[start:end].tobytes()
            start = end + gap

    def _learn(self, missing: set[bytes]) -> None:
        stems = {word: stem for word in missing if (stem := word.rstrip(STOPS)) != word and stem[-1:].isalpha()}
        parts = missing.difference(stems).union(stems.values(), (word[len(stem) :] for word, stem in stems.items()))
        self._encode_words([word.decode() for word in parts if word not in self.known])
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem) :]]
        self.held += sum(2 * len(word) + 200 for word in missing)

    def _encode_words(self, words: list[str]) -> None:
        # Letters alone are one word to the tokenizer; the capital dotted I comes apart in lower case.
        whole = [word for word in words if word.isalpha() and "İ" not in word]
        ids = np.array(self._ids(" ".join(whole)), "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(whole):
            self._remember(whole, ids, ends, 0)
            words = [word for word in words if not word.isalpha() or "İ" in word]
        marked = [word for word in words if MARK in word]
        words = [word for word in words if MARK not in word]
        if words:
            ids = np.array(self._ids(f" {MARK} ".join(words)), "<u4")
            self._remember(words, ids, np.append(np.flatnonzero(ids == self.mark[0]), len(ids)), 1)
        for word in marked:
            self.known[word.encode()] = np.array(self._ids(word), "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        if self.held > MAX_WORD_CACHE:
            self.known.clear()
            self.held = 0
        split = [(text if any(sign in text for sign in CASED) else text.lower()).split() for text in texts]
        if missing := {word for words in split for word in words if word not in self.known}:
            self._learn(missing)
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def load_encoder(path: str) -> WordEncoder:
    """The encoder of ``path``, read once in each Python process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut_documents(docs: DataFrame, path: str, size: int, end_id: int, keep_ids: bool) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, with ``keep_ids``, ``token_ids``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbers = {"piece": (pa.int32(), "int"), "start": (pa.int64(), "long"), "length": (pa.int32(), "int"), "ids_crc32": (pa.int64(), "long")}
    end = np.array([end_id], "<u4").tobytes()

    def pieces(ids: bytes) -> Iterator[tuple]:
        for piece, start in enumerate(range(0, len(ids), 4 * size)):
            part = ids[start : start + 4 * size]
            yield piece, start // 4, len(part) // 4, crc32(part), part

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(path)
        for batch in batches:
            texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
            for first, after in slices(texts, GROUP_BYTES):
                found = [(row, *piece) for row, ids in enumerate(encoder.encode(texts[first:after]), first) for piece in pieces(ids + end)]
                rows, *columns, parts = zip(*found, strict=True)
                arrays = [batch.column("doc_id").take(pa.array(rows, pa.int64()))]
                arrays += [pa.array(column, kind) for column, (kind, _) in zip(columns, numbers.values(), strict=True)]
                if keep_ids:
                    bounds = np.cumsum([0, *columns[2]], dtype=np.int32)
                    arrays.append(pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(parts), "<i4")))
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *numbers, *(["token_ids"] if keep_ids else [])])

    schema = f"doc_id {id_type}, " + ", ".join(f"{name} {kind}" for name, (_, kind) in numbers.items()) + (", token_ids array<int>" if keep_ids else "")
    return map_texts(docs.select("doc_id", F.col("text").cast("string").alias("text")), cut, schema)


class _Stock:
    """How many pieces of each length are left, with a bit set for each length that has some."""

    def __init__(self, counts: Mapping[int, int], size: int) -> None:
        self.size = size
        self.left = Counter({length: count for length, count in counts.items() if count})
        self.have = sum(1 << length for length in self.left)
        self.mirrored = sum(1 << (size - length) for length in self.left)

    def take(self, length: int, count: int) -> None:
        self.left[length] -= count
        if not self.left[length]:
            self.have ^= 1 << length
            self.mirrored ^= 1 << (self.size - length)

    def pair(self, total: int, used: Counter, longest: int) -> tuple[int, int] | None:
        """Two lengths that sum up to ``total``, none above ``longest``; the most uneven ones first."""
        sums = self.have & (self.mirrored >> (self.size - total)) & ((2 << min(longest, total - 1)) - 1)
        while sums:
            long = sums.bit_length() - 1
            if 2 * long < total:
                return None
            if self._lasts(used, long, total - long):
                return long, total - long
            sums ^= 1 << long
        return None

    def _lasts(self, used: Counter, *lengths: int) -> bool:
        return all(self.left[length] >= used[length] + lengths.count(length) for length in lengths)

    def filling(self, gap: int, used: Counter) -> tuple[int, ...]:
        """One, two or three lengths that fill ``gap`` exactly, else the longest that fits, else nothing."""
        if self.left[gap] > used[gap]:
            return (gap,)
        if two := self.pair(gap, used, gap):
            return two
        fitting = self.have & ((2 << gap) - 1)
        longest = 0
        while fitting:
            first = fitting.bit_length() - 1
            fitting ^= 1 << first
            if self.left[first] <= used[first]:
                continue
            longest = longest or first
            if 3 * first < gap:
                break
            if first < gap - 1 and (two := self.pair(gap - first, used + Counter([first]), first)):
                return (first, *two)
        return (longest,) if longest else ()


def plan_sequences(counts: Mapping[int, int], size: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    One row for each stretch of pieces with an equal place in their sequences: ``length``, number of the first
    piece, number of the first sequence, offset. The next piece goes to the next sequence. Every step
    uses up a length, so the plan grows with the number of lengths and not of pieces.
    """
    stock = _Stock(counts, size)
    numbered: Counter = Counter()
    rows, sequences = [], 0
    for length in sorted(stock.left, reverse=True):
        while stock.left[length]:
            parts, gap = [length], size - length
            used = Counter(parts)
            while gap and (more := stock.filling(gap, used)):
                parts += more
                used.update(more)
                gap -= sum(more)
            copies = min(stock.left[part] // times for part, times in used.items())
            offset = 0
            for part in parts:
                rows.append((part, numbered[part], sequences, offset))
                numbered[part] += copies
                offset += part
            for part, times in used.items():
                stock.take(part, times * copies)
            sequences += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _number_by_length(pieces: DataFrame) -> DataFrame:
    """``number``: from 0 without gaps among the pieces of equal length. A frequent length is numbered in many
    groups at once, each of which starts where those before it end."""
    total = pieces.count()
    row = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    pieces = pieces.select("*", *row).withColumn("bucket", F.pmod(F.xxhash64("file", "row"), F.lit(total // BUCKET_ROWS + 1)))
    sizes = pieces.groupBy("length", "bucket").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("file", "row")) - 1
    numbered = pieces.withColumn("within", within).join(sizes, ["length", "bucket"])
    return numbered.withColumn("number", F.col("before") + F.col("within")).drop("file", "row", "bucket", "before", "within")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``size`` tokens.

    Gives ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` and, with ``keep_ids``, ``token_ids``. A document's ids end with ``end_id``; a null or empty
    text has that id alone. Only documents longer than a sequence are cut. Repeated rows and null ids are packed like
    any other row; other columns are left out. ``tokenizer_path`` must exist on every worker and defaults to the
    word tokenizer in the folder that ``TOKENIZER_DIR`` names.
    """
    folder = run_dir(docs.sparkSession, "packing")
    pieces = materialize(cut_documents(docs, tokenizer_path or default_tokenizer_path(), size, end_id, keep_ids), f"{folder}/pieces")
    counts = dict(pieces.groupBy("length").count().collect())  # ``size`` rows at most
    plan = plan_sequences(counts, size)
    keys = (plan[:, 0] << 40) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset int")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(keys, (length.to_numpy(np.int64) << 40) + number.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": plan[row, 2] + number.to_numpy() - plan[row, 1], "offset": plan[row, 3]})

    placed = _number_by_length(pieces).withColumn("place", place("length", "number"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *(["token_ids"] if keep_ids else [])]
    return placed.select(*columns)

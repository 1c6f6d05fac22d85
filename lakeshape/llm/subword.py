"""Subword encoding and decoding with a SentencePiece merge-type (BPE) model.

The encoder does not replay merges over the whole text. It walks left to right,
takes the longest piece that starts at each position (found in an Aho-Corasick
automaton), and accepts a piece only if it can stand next to the one
before it: two neighbours are compatible when merging their joined characters
from scratch gives the same two pieces back. That is read off the merges at their
common edge, last one first. Where no piece fits, the position is
marked as failed in a bitfield and the walk steps back. A sequence whose neighbours
are all compatible is the one that merging the whole text would give.

No piece of a usable vocabulary holds a space after another character, so text is
encoded in runs that start at spaces or line breaks, and the result of a run is
remembered if it is short, for as long as it keeps coming up: memory is bounded by
``CACHE_BYTES``, ``CACHE_PAIRS`` and the longest text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from lakeshape.llm.words import map_texts, slices, texts

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
CACHE_BYTES = 96 << 20  # remembered runs in each Python process
CACHE_PAIRS = 100_000
LONGEST_REMEMBERED = 40
GROUP_BYTES = 2 << 20  # texts that are sent on together
# Latin letters. Where no piece joins one of them to another kind of character, a run can end there.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
MIXED = re.compile(f"[{LETTERS}][^{LETTERS} ]|[^{LETTERS} ][{LETTERS}]")
NEVER, ALWAYS = float("-inf"), float("inf")


class _Remembered(dict):
    """A dictionary that computes what it lacks."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value


class SubwordModel:
    """Encoder and decoder for one model file.

    Models with a character map, without byte pieces, or with user-defined pieces
    are refused: their text would have to be rewritten before it is cut.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        spec = proto.normalizer_spec
        kinds = {piece.type for piece in proto.pieces}
        if (
            proto.trainer_spec.model_type != 2
            or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces
            or not spec.escape_whitespaces
            or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}
            or BYTE not in kinds
        ):
            raise ValueError(f"{path}: not a plain merge-type model with byte pieces")
        self.prefix = " " if spec.add_dummy_prefix else ""
        self.pieces = [piece.piece.replace(SPACE, " ") for piece in proto.pieces]
        self.kinds = [piece.type for piece in proto.pieces]
        self.end_id = proto.trainer_spec.eos_id
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == NORMAL}
        self.scores = {piece: proto.pieces[i].score for piece, i in self.ids.items()}
        self.last_special = max(i for i, kind in enumerate(self.kinds) if kind != NORMAL)
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError(f"{path}: pieces reach across spaces")
        alone = "" if any("\n" in piece for piece in self.ids) else "\n"
        apart = not any(MIXED.search(piece) for piece in self.ids)
        words = f" *[{LETTERS}]+| *[^ {alone}{LETTERS}]+" if apart else f" *[^ {alone}]+"
        self.runs = re.compile(f"{words}| +" + (f"|{alone}" if alone else ""))
        self.automaton = ahocorasick.Automaton()
        self.edges: dict[str, tuple[str, str, float]] = {}
        self.unordered: set[str] = set()
        valid = {piece for piece in sorted(self.ids, key=len) if self._learn_edges(piece)}  # others never come out of merging
        self.longest_in: dict[str, str] = {}  # for each start of a piece, the longest piece or character that it starts with
        for piece in valid:
            self.automaton.add_word(piece, len(piece))
            for end in range(1, len(piece) + 1):
                start = piece[:end]
                if start not in self.longest_in:
                    self.longest_in[start] = start if end == 1 or start in valid else self.longest_in[start[:-1]]
        self.shorter = {piece: self.longest_in[piece[:-1]] for piece in valid if len(piece) > 1}
        self.automaton.make_automaton()
        self.longest_piece = max(map(len, self.ids))
        self.compatible = _Remembered(self._stay_apart)
        self.run_digits: dict[str, str] = {}
        self.older_digits: dict[str, str] = {}
        self.held = self.added = 0
        self.rewritten: dict[str, str] = {}

    def _write_run(self, run: str, rewritten: dict[str, str]) -> str:
        """The ids of ``run`` as decimals. A run that decodes to other characters goes to ``rewritten``."""
        ids = self._encode_run(run)
        text = self._surface(ids)
        if text != run:
            rewritten[run] = text
        return " ".join(map(str, ids))

    def _merge(self, text: str, left: int = 1) -> list[str]:
        """Plain merging: join the best-scored neighbours, leftmost first, until none or ``left`` symbols are left."""
        get = self.scores.get
        symbols = list(text)
        scores = [get(a + b, NEVER) for a, b in pairwise(symbols)]
        while len(symbols) > left and (best := max(scores)) > NEVER:
            i = scores.index(best)
            symbols[i] += symbols.pop(i + 1)
            scores.pop(i)
            if i < len(scores):
                scores[i] = get(symbols[i] + symbols[i + 1], NEVER)
            if i:
                scores[i - 1] = get(symbols[i - 1] + symbols[i], NEVER)
        return symbols

    def _learn_edges(self, piece: str) -> bool:
        """Whether merging gives ``piece``. If so, keeps the two parts that its last merge joins, and that merge's score."""
        if len(piece) == 1:
            return True
        parts = self._merge(piece, 2)
        if len(parts) > 2:
            return False
        score = self.scores[piece]
        self.edges[piece] = (*parts, score)
        if any(part in self.unordered or part in self.edges and self.edges[part][2] <= score for part in parts):
            self.unordered.add(piece)  # a later merge with a better score
        return True

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the joined characters of two pieces gives the same two back.

        Takes back the merges at their common edge, the latest first. The pieces stay apart if what then
        meets there never has a better score than the merge taken back, or the same score further left.
        """
        left, right = pair
        if left in self.unordered or right in self.unordered:
            return self._merge(left + right) == [left, right]
        get, edges, character = self.scores.get, self.edges.get, ("", "", ALWAYS)
        if left + right in self.scores:
            return False
        while True:
            _, tail, left_score = edges(left, character)
            head, _, right_score = edges(right, character)
            if left_score < right_score:
                left = tail
                if get(left + right, NEVER) > left_score:
                    return False
            elif right_score < ALWAYS:
                right = head
                if get(left + right, NEVER) >= right_score:
                    return False
            else:
                return True

    def _encode_run(self, run: str) -> list[int]:
        size, width = len(run), self.longest_piece
        known_start, longest_in, shorter, compatible = self.automaton.longest_prefix, self.longest_in, self.shorter.get, self.compatible
        open_at = bytearray(b"\x01") * (size + 1)
        pieces: list[str] = []
        before, start, piece = "", 0, None
        while start < size:
            if piece is None:  # the longest piece here, or the character if no piece fits
                window = run[start : start + width]
                length = known_start(window)
                piece = longest_in[window[:length]] if length else window[0]
            while piece:
                end = start + len(piece)
                if open_at[end] and (not before or compatible[before, piece]):
                    break
                piece = shorter(piece)
            if piece:
                pieces.append(piece)
                before, start, piece = piece, end, None
            elif pieces:  # nothing fits here: mark the place and shorten the piece before it
                open_at[start] = 0
                piece = pieces.pop()
                start -= len(piece)
                before = pieces[-1] if pieces else ""
            else:
                raise ValueError(f"no encoding for {run[:50]!r}")
        try:
            return [self.ids[piece] for piece in pieces]
        except KeyError:  # characters without a piece
            return [i for piece in pieces for i in self._piece_ids(piece)]

    def _piece_ids(self, piece: str) -> list[int]:
        return [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]

    def _cut(self, text: str) -> list[str]:
        return self.runs.findall(self.prefix + text.replace(SPACE, " ")) if text else []

    def _surface(self, ids) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD each."""
        if min(ids, default=0) > self.last_special:
            return "".join([self.pieces[i] for i in ids])
        parts: list[str] = []
        pending = bytearray()
        for i in [*ids, -1]:
            if i >= 0 and self.kinds[i] == BYTE:
                pending.append(int(self.pieces[i][3:5], 16))
                continue
            if pending:
                parts.append(_decode_bytes(bytes(pending)))
                pending.clear()
            if i >= 0 and self.kinds[i] == NORMAL:
                parts.append(self.pieces[i])
            elif i >= 0 and self.kinds[i] == UNKNOWN:
                parts.append(" ⁇ ")
        return "".join(parts)

    def encode(self, text: str | None) -> list[int]:
        """The ids of ``text``, with the end id last. No text gives the end id alone."""
        return [i for run in self._cut(text or "") for i in self._encode_run(run)] + [self.end_id]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: control ids vanish and the space put before the text is taken off."""
        text = self._surface(ids)
        return text[1:] if self.prefix and text.startswith(" ") else text

    def write(self, text: str | None) -> tuple[str, str]:
        """The ids of ``text`` as decimals joined by spaces, and the text decoded from them.

        Same as ``encode`` and ``decode(encode)``, put together from remembered runs.
        """
        if self.added > CACHE_BYTES // 2:  # forget the runs that did not come up since the last time
            self.older_digits, self.run_digits = self.run_digits, {}
            self.held, self.added = self.added, 0
            self.rewritten = {run: text for run, text in self.rewritten.items() if run in self.older_digits}
        runs = self._cut(text or "")
        known, long, rewritten = self.run_digits, {}, {}
        for run in set(runs).difference(known):
            if len(self.compatible) > CACHE_PAIRS:
                self.compatible.clear()
            if len(run) > LONGEST_REMEMBERED:
                long[run] = self._write_run(run, rewritten)
                continue
            remembered = self.older_digits.pop(run, None)
            known[run] = remembered or self._write_run(run, self.rewritten)
            size = 170 + 2 * len(run) + len(known[run])
            self.added += size
            self.held += 0 if remembered else size
        digits = " ".join([*([long.get(run) or known[run] for run in runs] if long else map(known.__getitem__, runs)), str(self.end_id)])
        if self.rewritten or rewritten:
            rewritten |= self.rewritten
            runs = [rewritten.get(run, run) for run in runs]
        back = "".join(runs)
        return digits, back[1:] if self.prefix and back.startswith(" ") else back


def _decode_bytes(data: bytes) -> str:
    """UTF-8 text, with U+FFFD for each single byte that fits nowhere."""
    out, i = [], 0
    while i < len(data):
        for size in (1, 2, 3, 4):
            try:
                out.append(data[i : i + size].decode())
                i += size
                break
            except UnicodeDecodeError:
                continue
        else:
            out.append("�")
            i += 1
    return "".join(out)


_models: dict[str, SubwordModel] = {}


def load_model(path: str) -> SubwordModel:
    """The model of ``path``, read once in each Python process."""
    if path not in _models:
        _models[path] = SubwordModel(path)
    return _models[path]


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_path: str | None = None, keep: Sequence[str] = ("token_ids", "decoded")) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, as far as ``keep``
    names them, the ids themselves and the text decoded from them (``token_ids``, ``decoded``).

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. A null text counts as empty and
    has the end id alone. Repeated rows give repeated results. Each document is encoded
    where it is read: nothing is shuffled. ``model_path`` must exist on every worker;
    it defaults to the 32k piece model in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_path or default_model_path()
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += "".join(f", {name} {kind}" for name, kind in (("token_ids", "array<int>"), ("decoded", "string")) if name in keep)
    names = [column.split()[0] for column in schema.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for batch in batches:
            read = texts(batch.column("text"))
            for start, end in slices(read, GROUP_BYTES):
                rows, ids, decoded = [], [], []
                for text in read[start:end]:
                    digits, back = model.write(text.decode("utf-8", "replace"))
                    hashes = [hashlib.sha256(x.encode("utf-8", "replace")).hexdigest() for x in (digits, back)]
                    rows.append((digits.count(" ") + 1, *hashes))
                    if "token_ids" in keep:
                        ids.append(np.fromstring(digits, np.int32, sep=" "))
                    if "decoded" in keep:
                        decoded.append(back)
                kinds = (pa.int64(), pa.string(), pa.string())
                columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
                if "token_ids" in keep:
                    columns.append(pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids)))
                if "decoded" in keep:
                    columns.append(pa.array(decoded, pa.string()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], *columns], names)

    return map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), encode, schema)

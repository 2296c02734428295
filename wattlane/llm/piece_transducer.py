"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer is compiled from a SentencePiece model: a normaliser, one path per piece from its characters to its
number, and byte paths for characters without a piece. Composed with a text it is a lattice over the text's positions,
and the encoding is the path of least total weight (the tropical semiring: weights add along a path, the least path wins).

In a unigram model a piece weighs minus its log-probability. In a BPE model scores only rank the merges, so their sum says
nothing. There the state also remembers the last piece, and an arc has infinite weight if merging would not have left the
two pieces side by side. Exactly one path then stays finite: the encoding that merging in order of rank gives.

Pieces never span a space, so texts are encoded word by word, and frequent words and parts are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Arrow batches are handed on at about so many pieces.
PIECES_PER_BATCH = 1 << 20
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceTransducer:
    """Encodes and decodes texts; made from the bytes of a SentencePiece model file."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = proto.SentencePiece
        self.normalizer, self.merges = proto.normalizer_spec, proto.trainer_spec.model_type == proto.trainer_spec.BPE
        if self.normalizer.precompiled_charsmap or not self.normalizer.escape_whitespaces:
            raise ValueError("only models that keep characters as they are can be compiled")
        self.number = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.score = [p.score for p in proto.pieces]
        self.byte = {int(p.piece[3:5], 16): k for k, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.unknown = next(k for k, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        value = {k: bytes([b]) for b, k in self.byte.items()} | {self.unknown: " ⁇ ".encode()}
        self.output = [
            value.get(k, b"" if p.type == kinds.CONTROL else p.piece.replace(SPACE, " ").encode()) for k, p in enumerate(proto.pieces)
        ]
        self.encode_unit = lru_cache(1 << 17)(self._encode_parts)
        self.encode_part = lru_cache(1 << 18)(self._shortest_path)
        self.stay_apart = lru_cache(1 << 18)(self._stay_apart)
        #: How merging makes each piece: the two parts of its last merge. Pieces that merging never makes are left out.
        self.halves: dict[str, tuple[str, str]] = {}
        if self.merges:
            made = {piece: parts for piece in self.number if (parts := self._merge(piece)) is not None}
            self.number = {piece: number for piece, number in self.number.items() if piece in made}
            self.halves = {piece: parts for piece, parts in made.items() if len(piece) > 1}
        #: The piece paths: a state maps a character to the next state, and "" to the piece that ends there.
        self.start: dict = {}
        for piece in self.number:
            state = self.start
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = piece
        #: Neighbouring characters that some piece holds. Between any others a text can be cut.
        self.together = {piece[k : k + 2] for piece in self.number for k in range(len(piece) - 1)}

    def normalize(self, text: str) -> str:
        """The text as the model sees it, with spaces as they are."""
        if self.normalizer.remove_extra_whitespaces:
            text = " ".join(filter(None, text.split(" ")))
        return text

    def _merge(self, piece: str) -> tuple[str, str] | None:
        """Join neighbours, best-ranked piece first and leftmost among equals; the last join, or None if parts remain."""
        parts, halves = list(piece), (piece, "")
        while len(parts) > 1:
            ranked = [(-self.score[n], k) for k in range(len(parts) - 1) if (n := self.number.get(parts[k] + parts[k + 1])) is not None]
            if not ranked:
                return None
            _, k = min(ranked)
            halves = parts[k], parts[k + 1]
            parts[k : k + 2] = ["".join(halves)]
        return halves

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces side by side.

        Goes back in time: undoes the later of the merges that made the two parts next to the border, and looks whether
        those parts would have joined across the border before that merge came.
        """
        number, score = self.number, self.score
        limit, first = inf, False
        while True:
            joined = number.get(left + right)
            if joined is not None and (-score[joined] < limit or first and -score[joined] == limit):
                return False
            rank_left = -score[number[left]] if left in self.halves else -1.0
            rank_right = -score[number[right]] if right in self.halves else -1.0
            if rank_left < 0 and rank_right < 0:
                return True
            if rank_left > rank_right:
                left, limit, first = self.halves[left][1], rank_left, False
            else:
                # Of equal merges the leftmost comes first, and one across the border lies left of one inside ``right``.
                right, limit, first = self.halves[right][0], rank_right, True

    def _encode_parts(self, unit: str) -> tuple[int, ...]:
        """The pieces of a unit, cut wherever no piece can reach across: a word apart from the comma behind it."""
        cuts = [0, *(k for k in range(1, len(unit)) if unit[k - 1 : k + 1] not in self.together), len(unit)]
        return tuple(chain.from_iterable(self.encode_part(unit[a:b]) for a, b in zip(cuts, cuts[1:])))

    def _shortest_path(self, unit: str) -> tuple[int, ...]:
        """The pieces on the path of least weight through the lattice of one unit."""
        size, apart = len(unit), self.stay_apart
        weight, last, came = [0.0] + [inf] * size, [""] * (size + 1), [0] * (size + 1)
        for start in range(size):
            state, before, so_far = self.start, last[start], weight[start]
            for end, character in enumerate(unit[start:], start + 1):
                state = state.get(character)
                if state is None and end > start + 1:
                    break
                piece = state.get("") if state else None
                if piece is None:
                    if end > start + 1:
                        continue
                    piece = character
                if self.merges:
                    # Only one arc into a position is finite, so a position that was reached needs no other.
                    if weight[end] == inf and (not start or apart(before, piece)):
                        weight[end], last[end], came[end] = 0.0, piece, start
                else:
                    total = so_far - (self.score[self.number[piece]] if piece in self.number else -100.0)
                    if total < weight[end]:
                        weight[end], last[end], came[end] = total, piece, start
                if state is None:
                    break
        pieces, at = [], size
        while at:
            number = self.number.get(last[at])
            pieces += [number] if number is not None else self._fall_back(last[at])
            at = came[at]
        return tuple(reversed(pieces))

    def _fall_back(self, character: str) -> list[int]:
        """A character without a piece as its bytes, last one first."""
        return [self.byte[b] for b in reversed(character.encode())] if self.byte else [self.unknown]

    def encode(self, text: str) -> Iterator[int]:
        """The numbers of the text's pieces."""
        text = self.normalize(text)
        if not text:
            return iter(())
        prefix = SPACE if self.normalizer.add_dummy_prefix else ""
        return chain.from_iterable(map(self.encode_unit, _UNIT.findall(prefix + text.replace(" ", SPACE))))

    def decode(self, pieces: list[int]) -> str:
        """The normal text that the pieces stand for."""
        data = b"".join(map(self.output.__getitem__, pieces)).decode(errors="replace")
        return data[1:] if self.normalizer.add_dummy_prefix and data.startswith(" ") else data


def read_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """All rows and columns, with the piece numbers of ``text`` in ``pieces`` and their number in ``n_pieces``.

    ``decodes`` says whether the pieces give back the text as the model sees it (extra spaces are not kept). A null text
    has null in all three, an empty one has no pieces. Input columns of these names are replaced.
    """
    kept = documents.drop("pieces", "n_pieces", "decodes")
    place = kept.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model)

        def close(batch: pa.RecordBatch, rows: list) -> pa.RecordBatch:
            missing = np.array([row is None for row in rows], bool)
            sizes = np.array([0 if row is None else len(row[0]) for row in rows])
            flat = np.concatenate([row[0] for row in rows if row is not None] or [np.empty(0, np.int32)])
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), mask=np.append(missing, False))
            return pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(flat)), pa.array(sizes, mask=missing),
                 pa.array([None if row is None else row[1] for row in rows], pa.bool_())],
                [*batch.schema.names, "pieces", "n_pieces", "decodes"],
            )

        for batch in batches:
            rows, first, held = [], 0, 0
            for k, value in enumerate(batch.column(place)):
                text = value.as_py()
                if text is None:
                    rows.append(None)
                else:
                    pieces = list(transducer.encode(text))
                    rows.append((np.array(pieces, np.int32), transducer.decode(pieces) == transducer.normalize(text).replace(SPACE, " ")))
                    held += len(pieces)
                if held > PIECES_PER_BATCH:
                    yield close(batch.slice(first, k + 1 - first), rows)
                    rows, first, held = [], k + 1, 0
            if rows:
                yield close(batch.slice(first), rows)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(encode, f"{fields}, pieces array<int>, n_pieces long, decodes boolean")


@lru_cache(1)
def _transducer(model: bytes) -> PieceTransducer:
    """One transducer per Python worker, so the words it remembers serve all its tasks."""
    return PieceTransducer(model)

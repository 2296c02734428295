"""Words of whole texts as numpy arrays, shared by the text operators.

A batch of texts arrives from Spark as one Arrow column, whose bytes already lie
one after another. The functions here find every word in that byte array at
once: a word is a run of bytes other than ASCII white space, which for UTF-8 is
the same as a run of such characters. Texts are handled in blocks of about a
mebibyte, so memory does not depend on the batch, and never cut: a longer text
is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
WORD_BYTE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
FIRST_BYTE = (_BYTES & 0xC0) != 0x80  # bytes that begin a code point
#: ASCII letters and digits, and all bytes of other characters.
TERM_BYTE = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class Block(NamedTuple):
    """Texts ``first`` to ``stop`` of a batch: their bytes and where each begins (and the last ends)."""

    first: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """First byte, end and text number of every word of a block, in order."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut an Arrow column of texts into blocks of whole texts; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Block(first, stop, data[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first])
        first = stop


def find_words(block: Block, letters: np.ndarray = WORD_BYTE) -> Words:
    """Every run of ``letters`` in a block; words never reach from one text into the next."""
    inside = letters[block.data]
    size = len(inside)
    before = np.zeros(size, bool)
    before[1:] = inside[:-1]
    before[block.offsets[block.offsets < size]] = False
    after = np.zeros(size, bool)
    after[:-1] = inside[1:]
    after[block.offsets[block.offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(block.offsets, starts, "right") - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, equal wherever equal bytes stand."""
    global _powers
    if len(_powers[0]) <= len(data):
        size = len(data) + BLOCK_BYTES // 4
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b % 2**64, np.uint64))])
            for b in (_BASE, pow(_BASE, -1, 2**64))
        )
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers[0][: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flagged bytes each text holds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]

"""Quality rules: how far a document's characters and common words stray from its language.

Every language gets two reference histograms, summed over all documents marked
with it: one of character classes, one of the most common function words. A
document is compared with them by Jensen-Shannon distance (0: same distribution,
1: nothing in common) and passes if one language is near in both, so a wrong
language mark does no harm. The limit for words comes from the language itself: it
lies just below the distance of a text without any of its common words. A histogram
of few words says little, so short documents are judged by plain rules only: too few
words, or too many words in repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.words import FIRST_BYTE, LOWER, WORD_BYTE, Block, Words, find_words, mix, per_text, span_hashes, text_blocks

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for on was with as be by this are at from "
    "der die und das den von zu mit sich des auf ist ein eine nicht "
    "de la le les et des en un une que du pour dans est au par sur "
    "el los las y una por con para del se no su"
).split()
#: Lower-case letters, capitals, sentence marks, other ASCII marks, beginnings of other characters, spaces. Digits
#: stay out: a telephone number or an order number says nothing about the prose around it.
CHARACTER_CLASSES = 6
WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules. Either distance is judged from so many words on.

    ``max_word_distance`` is a share of the distance that a text without any common word has. A language with
    hardly any listed words, where that distance is below ``least_word_distance``, is judged by characters only.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    min_words_for_characters: int = 40
    min_words_for_common_words: int = 80
    max_character_distance: float = 0.14
    max_word_distance: float = 0.9
    least_word_distance: float = 0.2


def _character_class() -> np.ndarray:
    classes = np.full(256, 3)
    for number, members in enumerate((range(97, 123), range(65, 91), b".,;:?'\"()-")):
        classes[list(members)] = number
    classes[128:] = 4
    classes[~WORD_BYTE] = 5
    return classes


_CLASS = _character_class()
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_EDGE = np.isin(np.arange(256), list(b".,;:!?"))


def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    known = sorted(set(COMMON_WORDS))
    data = np.frombuffer("".join(known).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in known])
    hashes = span_hashes(data, np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(hashes)
    return hashes[order], order


def histograms(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its characters by class and its words by common word (the last column counts the others)."""
    texts = len(offsets) - 1
    counted = FIRST_BYTE[data] & ((data < 48) | (data > 57))
    rows = np.repeat(np.arange(texts), np.diff(offsets))
    characters = np.bincount(
        (rows * CHARACTER_CLASSES + _CLASS[data])[counted], minlength=texts * CHARACTER_CLASSES
    ).reshape(texts, -1)
    hashes, order = _common_hashes()
    ends = words.ends - (_EDGE[data[words.ends - 1]] & (words.ends - words.starts > 1)) if len(words.ends) else words.ends
    own = span_hashes(LOWER[data], words.starts, ends)
    at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
    which = np.where(hashes[at] == own, order[at], len(hashes))
    common = np.bincount(words.rows * (len(hashes) + 1) + which, minlength=texts * (len(hashes) + 1))
    return characters, common.reshape(texts, -1)


def shannon_distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``counts`` to each row of ``references``, in [0, 1]."""
    p = counts[:, None, :] / np.maximum(counts.sum(1), 1)[:, None, None]
    q = references[None, :, :] / np.maximum(references.sum(1), 1)[None, :, None]
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(a > 0, a * np.log2(a / middle), 0).sum(2)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Flags the first of equal keys."""
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def duplicate_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of the text."""
    texts = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(breaks + 1, offsets[:-1])
    starts = starts[starts < len(data)]
    if not len(starts):
        return np.zeros(texts, np.int64)
    ends = np.concatenate([starts[1:], [len(data)]])
    ends = ends - (data[ends - 1] == 10)
    inside = np.concatenate([[0], np.cumsum(WORD_BYTE[data])])
    full = inside[ends] > inside[starts]
    starts, ends = starts[full], ends[full]
    rows = np.searchsorted(offsets, starts, "right") - 1
    again = ~_firsts(mix(span_hashes(data, starts, ends) + rows.astype(np.uint64)))
    return np.bincount(rows[again], minlength=texts)


def repeated_words(hashes: np.ndarray, rows: np.ndarray, texts: int, window: int = WINDOW) -> np.ndarray:
    """Per text, the words that stand in a window of ``window`` words found at least twice in the text."""
    count = len(hashes) - window + 1
    if count < 2:
        return np.zeros(texts, np.int64)
    keys = np.zeros(count, np.uint64)
    for k in range(window):
        keys = mix(keys) + hashes[k : k + count]
    whole = np.flatnonzero(rows[:count] == rows[window - 1 :])
    keys = mix(keys[whole]) + rows[whole].astype(np.uint64)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(texts, np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    begin = whole[twice[at] == keys]
    change = np.bincount(begin, minlength=len(hashes) + 1) - np.bincount(begin + window, minlength=len(hashes) + 1)
    return np.bincount(rows[np.cumsum(change)[: len(hashes)] > 0], minlength=texts)


def language_references(documents: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Reference histograms of every language, summed over all ordinary documents marked with it.

    Ordinary means at least 20 words and at most one symbol in 200 characters, so that junk does not pull the
    reference towards itself. Only the summed histograms reach the driver. Documents without a language or text
    add nothing.
    """
    width = CHARACTER_CLASSES + len(set(COMMON_WORDS)) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for block in text_blocks(batch.column("text")):
                words = find_words(block)
                both = np.hstack(histograms(block.data, block.offsets, words))
                symbols = per_text(_SYMBOL[block.data], block.offsets)
                plain = (200 * symbols <= np.diff(block.offsets)) & (np.bincount(words.rows, minlength=len(both)) >= 20)
                both, own = both[plain], languages[block.first : block.stop][plain]
                for language in set(own):
                    sums[language] = sums.get(language, 0) + both[own == language].sum(0)
        places = np.tile(np.arange(width), len(sums))
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(list(sums), width), pa.string()), pa.array(places, pa.int32()),
                 pa.array(np.concatenate(list(sums.values())), pa.int64())],
                ["lang", "place", "n"],
            )

    rows = (
        documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
        .select("lang", "text")
        .mapInArrow(count, "lang string, place int, n long")
        .groupBy("lang", "place")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    found: dict[str, np.ndarray] = {}
    for row in rows:
        found.setdefault(row.lang, np.zeros(width))[row.place] = row.n
    return {k: (v[:CHARACTER_CLASSES], v[CHARACTER_CLASSES:]) for k, v in sorted(found.items())}


REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, character_distance double, word_distance double"
)


class _Judge:
    """Measures and judges the texts of an Arrow column, block by block."""

    def __init__(self, rules: QualityRules, references: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.rules = rules
        self.known = [np.array([r[k] for r in references.values()]) for k in (0, 1)]
        if references:
            without = np.zeros((1, self.known[1].shape[1]))
            without[0, -1] = 1
            bare = shannon_distance(without, self.known[1])[0]
            self.word_limits = np.where(bare >= rules.least_word_distance, rules.max_word_distance * bare, np.inf)

    def report(self, block: Block) -> list[pa.Array]:
        """The columns of REPORT for the texts of one block."""
        rules, data, offsets = self.rules, block.data, block.offsets
        texts = block.stop - block.first
        words = find_words(block)
        n_words = np.bincount(words.rows, minlength=texts)
        repeats = repeated_words(span_hashes(data, words.starts, words.ends), words.rows, texts)
        failed = (n_words < rules.min_words) | (100 * repeats > rules.max_repeated_percent * n_words)
        compared = (n_words >= rules.min_words_for_characters) & (len(self.known[0]) > 0)
        distances, far = np.zeros((2, texts)), np.zeros(texts, bool)
        if compared.any():
            both = [shannon_distance(own[compared], known) for own, known in zip(histograms(data, offsets, words), self.known)]
            enough = n_words[compared, None] >= rules.min_words_for_common_words
            excess = np.maximum(both[0] / rules.max_character_distance, np.where(enough, both[1] / self.word_limits, 0))
            nearest = excess.argmin(1)[:, None]
            distances[:, compared] = [np.take_along_axis(d, nearest, 1)[:, 0] for d in both]
            far[compared] = excess.min(1) > 1
        return [
            pa.array(n_words), pa.array(per_text(WORD_BYTE[data] & FIRST_BYTE[data], offsets)),
            pa.array(per_text(_SYMBOL[data], offsets)), pa.array(duplicate_lines(data, offsets)),
            pa.array(repeats), pa.array(failed), pa.array(~failed & ~far),
            pa.array(distances[0], mask=~compared), pa.array(distances[1], mask=~compared),
        ]


def judge_documents(documents: DataFrame, key: str = "doc_id", rules: QualityRules = QualityRules(),
                    references: dict[str, tuple[np.ndarray, np.ndarray]] | None = None) -> DataFrame:
    """Judge every document by its whole text: one row per input row with ``key`` and the measures of REPORT.

    ``base_failed`` says that a plain rule rejects the document, ``kept`` that no rule does. A null text has no
    words and fails. Distances are those to the language that fits best in both; they are null where nothing was
    compared: for short documents, or without references.
    Repeated rows are judged alike; other columns are ignored.
    """
    references = language_references(documents) if references is None else references
    judge = _Judge(rules, references)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[block.first : block.stop], *judge.report(block)],
                    ["key", *(part.split()[0] for part in REPORT.split(", "))],
                )

    chosen = documents.select(F.col(key).alias("key"), "text")
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(report, f"key {kind}, {REPORT}").withColumnRenamed("key", key)


def keep_good(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, with all their columns."""
    judge = _Judge(rules, language_references(documents))
    place = documents.columns.index("text")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                yield batch.slice(block.first, block.stop - block.first).filter(judge.report(block)[6])

    return documents.mapInArrow(sift, documents.schema)

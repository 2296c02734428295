"""Language identification with spans: which language each stretch of a text is written in.

Every word gets a score per language from its letters (log-likelihood of its character trigrams). Only languages that
are written in the word's script are candidates. The Viterbi path over the words then labels each word, paying a penalty
for every switch of language, so a stray word does not break a span but a foreign paragraph does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.words import LOWER, Block, find_words, text_blocks

UNKNOWN = "und"
TRIGRAM_SLOTS = 1 << 15
#: The model is fitted on about so many labelled documents, chosen by a hash of their text.
TRAINING_DOCUMENTS = 20_000
SWITCH_PENALTY = 8.0

#: First bytes of UTF-8 letters by script: Latin, Greek, Cyrillic, Hebrew and Arabic, Indic and other, East Asian.
SCRIPTS = ((0x41, 0xC9), (0xCD, 0xCF), (0xD0, 0xD4), (0xD6, 0xDD), (0xE0, 0xE2), (0xE3, 0xED))
_SCRIPT = np.full(256, -1)
for _number, (_first, _last) in enumerate(SCRIPTS):
    _SCRIPT[_first : _last + 1] = _number
_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_SCRIPT[~_LETTER | ((_BYTES >= 128) & (_BYTES < 0xC3))] = -1


@dataclass(frozen=True)
class LanguageModel:
    """``scores[slot, language]`` is a trigram's log-likelihood, ``written[script, language]`` whether they go together."""

    languages: tuple[str, ...]
    scores: np.ndarray
    written: np.ndarray


def letters_only(data: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes with A-Z in lower case and a space for every byte that belongs to no letter.

    Beyond ASCII these are the blocks of quotes, dashes, symbols and ideographic marks: U+0080 to U+00BF, U+2000 to
    U+2BFF and U+3000 to U+303F.
    """
    plain = np.where(_LETTER, LOWER, 32).astype(np.uint8)[data]
    after = np.append(data[1:], np.uint8(0))
    for marks, size in ((data == 0xC2, 2), ((data == 0xE2) & (after < 0xB0), 3), ((data == 0xE3) & (after == 0x80), 3)):
        at = np.flatnonzero(marks)
        for k in range(size):
            plain[at + k] = 32
    return plain


def trigram_slots(letters: np.ndarray) -> np.ndarray:
    """The slot of the trigram that ends at each byte; anything but letters is one boundary mark."""
    plain = letters.astype(np.uint32)
    one, two = np.full_like(plain, 32), np.full_like(plain, 32)
    one[1:], two[2:] = plain[:-1], plain[:-2]
    two[one == 32] = 32
    mixed = ((two << 16) | (one << 8) | plain) * np.uint32(2654435761)
    return np.where(plain == 32, 0, 1 + (mixed >> np.uint32(8)) % np.uint32(TRIGRAM_SLOTS - 1))


def fit_languages(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit the model on documents with ``lang`` and ``text``, about ``limit`` of them if there are more."""
    labelled = documents.where("lang is not null and text is not null").select("lang", "text")
    count = labelled.count()
    if count > limit:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * limit / count)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for block in text_blocks(batch.column("text")):
                letters = letters_only(block.data)
                slots, scripts = trigram_slots(letters), _SCRIPT[letters]
                for language, a, b in zip(languages[block.first : block.stop], block.offsets, block.offsets[1:]):
                    found = np.bincount(slots[a:b], minlength=TRIGRAM_SLOTS + len(SCRIPTS))
                    found[0] = 0
                    found[TRIGRAM_SLOTS:] = np.bincount(scripts[a:b][scripts[a:b] >= 0], minlength=len(SCRIPTS))
                    sums[language] = sums.get(language, 0) + found
        for language, found in sums.items():
            slots = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(slots), pa.string()), pa.array(slots), pa.array(found[slots])], ["lang", "slot", "n"]
            )

    rows = labelled.mapInArrow(tally, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(rows.lang.unique()))
    counts = np.zeros((TRIGRAM_SLOTS + len(SCRIPTS), len(languages)))
    counts[rows.slot.to_numpy(np.int64), [languages.index(x) for x in rows.lang]] = rows.n
    letters, scripts = counts[:TRIGRAM_SLOTS] + 0.5, counts[TRIGRAM_SLOTS:]
    scores = np.log(letters / letters.sum(0)) if languages else letters
    scores[0] = 0
    return LanguageModel(languages, scores, scripts > 0.01 * scripts.sum(0, keepdims=True))


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the path with the highest total score, less ``penalty`` per switch."""
    main = int(scores.sum(0).argmax())
    if scores.shape[1] == 1:
        return np.full(len(scores), main)
    ahead = np.cumsum(np.delete(scores, main, 1).max(1) - scores[:, main])
    if (ahead - np.minimum(np.minimum.accumulate(ahead), 0)).max() <= penalty:
        # No stretch of words gains more from all other languages together than a single switch costs.
        return np.full(len(scores), main)
    languages = range(scores.shape[1])
    total, came = scores[0].tolist(), []
    for word in scores[1:].tolist():
        top = max(total)
        switch, leader = top - penalty, total.index(top)
        came.append([k if total[k] >= switch else leader for k in languages])
        total = [word[k] + (total[k] if total[k] >= switch else switch) for k in languages]
    path = [total.index(max(total))]
    for step in reversed(came):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def word_scores(block: Block, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Text number and scores of every word that has letters."""
    words, letters = find_words(block), letters_only(block.data)
    sums = np.zeros(len(letters) + 1)
    np.cumsum(letters != 32, out=sums[1:])
    spelled = sums[words.ends] > sums[words.starts]
    starts, ends = words.starts[spelled], words.ends[spelled]
    scores, slots = np.empty((len(starts), len(model.languages))), trigram_slots(letters)
    for k in range(len(model.languages)):
        np.cumsum(model.scores[:, k][slots], out=sums[1:])
        scores[:, k] = sums[ends] - sums[starts]
    # The first letter with a script decides which languages a word may have; a script new to all rules out none.
    script = np.full(len(starts), -1)
    marked = np.flatnonzero(_SCRIPT[letters] >= 0)
    if len(marked) and len(starts):
        at = np.minimum(np.searchsorted(marked, starts), len(marked) - 1)
        inside = (marked[at] >= starts) & (marked[at] < ends)
        script[inside] = _SCRIPT[letters[marked[at][inside]]]
    allowed = np.vstack([model.written, np.ones(len(model.languages), bool)])[script]
    allowed[~allowed.any(1)] = True
    return words.rows[spelled], np.where(allowed, scores, scores.min(1, keepdims=True) - 20)


def identify_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id",
                       penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Label every document by its whole text: one row per input row.

    ``lang_pred`` is the language of most words (the first of several in order of name), ``score`` its share of the
    words with letters, and ``spans`` lists the stretches as language:words. Texts that are null or without a letter get
    ``und``, score 0 and no spans, as does every text if the model knows no language. A text whose only letters are signs
    like ℂ or ª, which tell nothing, gets the first language with score 0. Other columns are ignored.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, float, str]] = []
            for block in text_blocks(batch.column("text")):
                texts = block.stop - block.first
                rows, scores = word_scores(block, model) if model.languages else (np.empty(0, np.int64), None)
                bounds = np.searchsorted(rows, np.arange(texts + 1))
                for k, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                    text = block.data[block.offsets[k] : block.offsets[k + 1]]
                    spelled = (_LETTER[text] & (text < 128)).any() or any(map(str.isalpha, text.tobytes().decode()))
                    if a == b or not spelled:
                        found.append((model.languages[0] if spelled and model.languages else UNKNOWN, 0.0, ""))
                        continue
                    path = best_path(scores[a:b], penalty)
                    share = np.bincount(path, minlength=len(model.languages)) / (b - a)
                    cuts = np.flatnonzero(np.diff(path)) + 1
                    lengths = np.diff([0, *cuts.tolist(), b - a]).tolist()
                    spans = ",".join(f"{model.languages[path[c]]}:{n}" for c, n in zip([0, *cuts.tolist()], lengths))
                    found.append((model.languages[int(share.argmax())], float(share.max()), spans))
            names, shares, spans = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, pa.string())],
                ["key", "lang_pred", "score", "spans"],
            )

    chosen = documents.select(F.col(key).alias("key"), "text")
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(label, f"key {kind}, lang_pred string, score double, spans string").withColumnRenamed("key", key)

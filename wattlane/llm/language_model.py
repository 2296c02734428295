"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class in the context, times that of its group within the class in the context,
times that of the word in its group. Words that end alike share a class, and a class is dealt into groups by the words'
hashes, so any word has both, known or not. Class and group come from a maximum-entropy model: a softmax over the sum of
weight rows, one row for each active feature. Features are the previous word, the previous two words, and the word before
the previous one alone (a skip); for the group each is joined with the class. They are hashed into a table whose rows grow
with the number of distinct words. Inside a group only the word's own weight counts; its best value is known in closed
form, the smoothed share of the group that the word makes up in the training texts.

Training runs in rounds over disjoint parts of the training texts: every task takes gradient steps on its own texts, and
the changes are averaged in Spark, each row weighted by how often a task saw its feature. Word counts live in a table. Its
most frequent words, a bounded number, travel with the scoring tasks; all other words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.words import LOWER, Block, find_words, mix, span_hashes, text_blocks

CLASSES = 32
#: Rows of the feature table: one for every ``WORDS_PER_ROW`` distinct words, rounded to a power of two between these.
LEAST_ROWS, MOST_ROWS, WORDS_PER_ROW = 1 << 16, 1 << 19, 1 << 5
ROWS_PER_BLOCK = 1 << 6
ROUNDS = 2
BATCH, SCORED_AT_ONCE = 1 << 13, 1 << 11
STEP = 0.6
FREQUENT_WORDS = 1 << 18

_END, _BEGIN = np.uint64(0x51ED270B7A3C1F05), np.uint64(0x2545F4914F6CDD1D)
_SLOT_BITS = np.uint64(64 - 20)


class Tokens(NamedTuple):
    """Hash, group number and text number of every token of a block; a text's last token is its end.

    ``choices`` lists the class of every token and then its place in the class, ``features`` the rows that predict them.
    """

    hashes: np.ndarray
    groups: np.ndarray
    rows: np.ndarray
    choices: np.ndarray
    features: np.ndarray


class LanguageModel(NamedTuple):
    """``weights`` of the choices, ``inner`` (per group log10 of words seen, of distinct ones and one more), totals,
    the table of word ``counts`` (``word``, ``n``), and its frequent part as hashed arrays."""

    weights: np.ndarray
    inner: np.ndarray
    tokens: int
    distinct: int
    counts: DataFrame
    least: int
    frequent: tuple[np.ndarray, np.ndarray]


def tokenize(block: Block, table: int = LEAST_ROWS) -> Tokens:
    """Lower-case words of every text, each text closed by an end token; features fall into a ``table`` of so many rows."""
    data = LOWER[block.data]
    words = find_words(block)
    texts = block.stop - block.first
    place = np.arange(len(words.rows)) + words.rows
    hashes = np.full(len(place) + texts, _END)
    hashes[place] = span_hashes(data, words.starts, words.ends)
    last = data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, data[words.ends - 2], 0).astype(np.uint64)
    classes = np.full(len(hashes), CLASSES - 1)
    classes[place] = mix(last * np.uint64(256) + before) % np.uint64(CLASSES - 1)
    ends = np.cumsum(np.bincount(words.rows, minlength=texts) + 1) - 1
    rows = np.empty(len(hashes), np.int64)
    rows[place], rows[ends] = words.rows, np.arange(texts)
    one, two = np.full_like(hashes, _BEGIN), np.full_like(hashes, _BEGIN)
    one[1:], two[2:] = hashes[:-1], hashes[:-2]
    begins = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    one[begins], two[begins] = _BEGIN, _BEGIN
    two[begins[begins + 1 < len(two)] + 1] = _BEGIN
    shift = np.uint64(64 - int(table).bit_length() + 1)
    keys = np.stack([np.zeros_like(one), one, one * np.uint64(3) + two, two ^ _END])
    given = mix(classes.astype(np.uint64) + np.uint64(1))
    # Row numbers of two bytes are sorted far faster.
    features = (mix(np.concatenate([keys, keys ^ given], 1)) >> shift).astype(np.uint16 if table <= 1 << 16 else np.uint32)
    groups = (hashes % np.uint64(CLASSES)).astype(np.int64)
    return Tokens(hashes, classes * CLASSES + groups, rows, np.concatenate([classes, groups]), features)


def group_scores(weights: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Natural logarithm of the probability of each token's group in its context."""
    found = np.empty(len(tokens.choices))
    for a in range(0, len(found), SCORED_AT_ONCE):
        logits = _logits(weights, tokens.features[:, a : a + SCORED_AT_ONCE])
        logits -= logits.max(0)
        own = logits[tokens.choices[a : a + SCORED_AT_ONCE], np.arange(logits.shape[1])]
        found[a : a + SCORED_AT_ONCE] = own - np.log(np.exp(logits, out=logits).sum(0))
    return found.reshape(2, -1).sum(0)


def _logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """By choice and token, the sum of the weights of the token's features."""
    logits = weights.take(features[0], 0)
    for row in features[1:]:
        logits += weights.take(row, 0)
    return np.ascontiguousarray(logits.T)


class _Trainer:
    """Gradient steps with a rate that falls for each row of weights as its gradients add up."""

    def __init__(self, weights: np.ndarray) -> None:
        self.begin, self.weights = weights, weights.copy()
        self.squares = np.full(len(weights), 1e-2, np.float32)
        self.seen = np.zeros(len(weights), np.int64)

    def learn(self, tokens: Tokens) -> None:
        for a in range(0, len(tokens.choices), BATCH):
            features, choices = tokens.features[:, a : a + BATCH], tokens.choices[a : a + BATCH]
            wrong = _logits(self.weights, features)
            wrong -= wrong.max(0)
            np.exp(wrong, out=wrong)
            wrong /= wrong.sum(0)
            wrong[choices, np.arange(len(choices))] -= 1
            flat = features.ravel()
            order = np.argsort(flat, kind="stable")
            ordered = flat[order]
            first = np.flatnonzero(np.diff(ordered, prepend=ordered[0] + 1))
            counts = np.diff(first, append=len(flat))
            wrong, order = np.ascontiguousarray(wrong.T), order % len(choices)
            gradient = wrong.take(order[first], 0)
            again = counts > 1  # most rows occur once in a batch and need no sum
            if again.any():
                many = counts[again]
                gradient[again] = np.add.reduceat(wrong.take(order[np.repeat(again, counts)], 0), np.cumsum(many) - many, axis=0)
            self._step(ordered[first], gradient)
            self.seen[ordered[first]] += counts

    def _step(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        self.squares[rows] += np.einsum("rc,rc->r", gradient, gradient)
        gradient *= (STEP / np.sqrt(self.squares[rows]))[:, None]
        self.weights[rows] -= gradient


def _train_round(texts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """One round of gradient steps on all ``texts``; returns the averaged weights."""
    width = weights.shape[1]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = _Trainer(weights)
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                trainer.learn(tokenize(block, len(weights)))
        for a in range(0, len(weights), ROWS_PER_BLOCK):
            part = slice(a, a + ROWS_PER_BLOCK)
            if (seen := trainer.seen[part]).any():
                change = trainer.weights[part] - weights[part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a]), pa.array([change.astype(np.float16).tobytes()]), pa.array([seen.tobytes()])],
                    ["block", "change", "seen"],
                )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for block, change, seen in zip(*(column.to_pylist() for column in batch.columns)):
                often = np.frombuffer(seen, np.int64)
                both = np.frombuffer(change, np.float16).reshape(-1, width) * often[:, None].astype(np.float64), often
                if block in sums:
                    for total, part in zip(sums[block], both):
                        total += part
                else:
                    sums[block] = [part.copy() for part in both]
        for block, (change, seen) in sums.items():
            mean = (change / np.maximum(seen, 1)[:, None]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([mean.tobytes()])], ["block", "change"])

    changes = texts.select("text").mapInArrow(learn, "block long, change binary, seen binary")
    weights = weights.copy()
    for row in changes.repartition("block").mapInArrow(add, "block long, change binary").collect():
        change = np.frombuffer(row.change, np.float32).reshape(-1, width)
        weights[row.block : row.block + len(change)] += change
    return weights


def count_words(documents: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: ``word`` (its hash), ``group`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def merged() -> pa.RecordBatch:
            words, groups, counts = (np.concatenate(column) for column in zip(*parts))
            found, first, inverse = np.unique(words, return_index=True, return_inverse=True)
            totals = np.bincount(inverse, counts, len(found)).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(groups[first].astype(np.int32)), pa.array(totals)], ["word", "group", "n"]
            )

        for batch in batches:
            for block in text_blocks(batch.column("text")):
                tokens = tokenize(block)
                words, first, counts = np.unique(tokens.hashes, return_index=True, return_counts=True)
                parts.append((words, tokens.groups[first], counts))
                held += len(words)
                if held > 2_000_000:
                    yield merged()
                    parts, held = [], 0
        if parts:
            yield merged()

    return documents.select("text").mapInArrow(count, "word long, group int, n long").groupBy("word", "group").agg(F.sum("n").alias("n"))


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit the model on the whole texts of all ``documents``; a null text is empty and has only its end."""
    counts = count_words(documents).checkpoint()
    inner, tokens, distinct = np.zeros(CLASSES * CLASSES), 0, 0
    for row in counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        inner[row.group] = np.log10(row.n + row.v + 1)
        tokens, distinct = tokens + row.n, distinct + row.v
    # The frequent words: counts fall into steps of a quarter power of two; take whole steps from the top.
    least, room = 1 << 62, FREQUENT_WORDS
    steps = counts.groupBy(F.floor(4 * F.log2("n")).alias("step")).agg(F.count("*").alias("v"), F.min("n").alias("least"))
    for row in sorted(steps.collect(), reverse=True):
        if row.v > room:
            break
        least, room = row.least, room - row.v
    frequent = counts.where(F.col("n") >= least).select("word", "n").toPandas().sort_values(["n", "word"])
    slots = np.zeros(1 << 20, np.uint64), np.full(1 << 20, -1, np.int64)
    words = frequent.word.to_numpy(np.int64).view(np.uint64)
    at = (words >> _SLOT_BITS).astype(np.int64)
    slots[0][at], slots[1][at] = words, frequent.n.to_numpy(np.int64)

    table = min(max(LEAST_ROWS, 1 << (distinct // WORDS_PER_ROW).bit_length()), MOST_ROWS)
    weights = np.zeros((table, CLASSES), np.float32)
    part = F.pmod(F.xxhash64(F.lit(3), "text"), F.lit(ROUNDS))
    for number in range(ROUNDS):
        weights = _train_round(documents.where(part == number), weights)
    return LanguageModel(weights, inner, tokens, distinct, counts.select("word", "n"), least, slots)


def score_texts(documents: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """Score every whole text: one row per input row with ``key`` and log10 probabilities.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training. ``score`` is the model's log10 probability
    of the text; ``base_score`` that of single words by their smoothed counts alone. A null text is empty, and repeated
    rows are scored alike. Other columns are ignored.
    """
    weights, inner, (slots, known) = model.weights, model.inner, model.frequent

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                tokens, texts = tokenize(block, len(weights)), block.stop - block.first
                at = (tokens.hashes >> _SLOT_BITS).astype(np.int64)
                counts = np.where(slots[at] == tokens.hashes, known[at], -1)
                found = counts >= 0
                gain = group_scores(weights, tokens) / np.log(10) - inner[tokens.groups]
                rare = np.concatenate([[0], np.cumsum(np.bincount(tokens.rows[~found], minlength=texts))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[block.first : block.stop], pa.array(np.bincount(tokens.rows, minlength=texts)),
                     pa.array(np.bincount(tokens.rows[found], minlength=texts)),
                     pa.array(np.bincount(tokens.rows, np.where(found, np.log10(np.maximum(counts, 0) + 1), 0), texts)),
                     pa.array(np.bincount(tokens.rows, gain, texts)),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens.hashes[~found].view(np.int64)))],
                    ["key", "n_tokens", "n_known", "seen", "gain", "rare"],
                )

    chosen = documents.select(F.col(key).alias("key"), "text")
    kind = chosen.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_tokens long, n_known long, seen double, gain double, rare array<long>"
    scored = chosen.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(model.counts, "word").groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_seen"))
    )
    seen = F.col("seen") + F.coalesce("more_seen", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (seen - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (seen + F.col("gain")).alias("score"),
    )

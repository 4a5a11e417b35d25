"""Toxicity scores from a bidirectional recurrent network over words and their letters.

Texts are read in overlapping windows of words. Each word enters as a vector of its own
and the mean of its letter triples' vectors, so unseen forms of a known stem are
recognised. Attention pools a window's positions, and a text scores as its most toxic
window. Only whole texts carry labels, so training alternates between finding each
text's most toxic window and learning from it.

Defined cases: a null text and one without words score 0. Repeated rows score alike,
and extra columns pass through ``keep``. Without labelled rows every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelwise.llm import gru
from reelwise.llm.language import held_out
from reelwise.llm.words import hash_words, mix, text_slices, words_per_text
from reelwise.sources.tables import read_table

THRESHOLD = 0.3
SPAN, STRIDE = 32, 16  # words in a window, and from one window to the next
CERTAINTY = 2.0  # standard errors from which a word counts as telling
TRIPLES = 4096  # slots for hashed letter triples
BATCH = 4096


class Reading:
    """A run of texts as distinct words and overlapping windows of them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        lowered, starts, ends, hashes = hash_words(data, bounds)
        self.words, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        lengths = (ends - starts)[first]
        self.triple_starts = np.cumsum(lengths) - lengths
        at = np.repeat(starts[first] - 1 - self.triple_starts, lengths) + np.arange(lengths.sum())
        wide = lowered.astype(np.uint64)
        self.triples = (mix(wide[at] | wide[at + 1] << np.uint64(8) | wide[at + 2] << np.uint64(16))
                        % np.uint64(TRIPLES)).astype(np.intp)
        self.triple_counts = lengths
        span = words_per_text(starts, bounds)
        counts = np.diff(span)
        windows = np.where(counts > 0, -(-np.maximum(counts - SPAN, 0) // STRIDE) + 1, 0)
        self.text_of = np.repeat(np.arange(len(counts)), windows)
        place = np.arange(len(self.text_of)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = span[self.text_of] + place * STRIDE + np.arange(SPAN)[:, None]
        # The last entry, one past the distinct words, is padding.
        self.symbols = np.where(at < span[self.text_of + 1],
                                np.append(inverse, 0)[np.minimum(at, len(inverse))], len(self.words))


def new_model(rng: np.random.Generator, vocabulary: np.ndarray, size: int, hidden: int) -> dict[str, np.ndarray]:
    """``vocabulary`` holds sorted word hashes; row 0 of ``word`` stands for all others."""
    return gru.new_weights(rng, hidden, 2) | {
        "word": np.zeros((len(vocabulary) + 1, size), np.float32),
        "triple": rng.normal(0, 0.1, (TRIPLES, size)).astype(np.float32),
        "project": rng.normal(0, 1 / np.sqrt(size), (2, size, 3 * hidden)).astype(np.float32),
        "offset": np.zeros((2, 3 * hidden), np.float32),
    }


def word_slots(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    if not len(vocabulary):
        return np.zeros(len(words), np.intp)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at + 1, 0)


def letters_of(reading: Reading, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter triples of some distinct words: slots, where each word's begin, how many."""
    counts = reading.triple_counts[words]
    starts = np.cumsum(counts) - counts
    at = np.repeat(reading.triple_starts[words] - starts, counts) + np.arange(counts.sum())
    return reading.triples[at], starts, counts


def word_vectors(model: dict, vocabulary: np.ndarray, reading: Reading, words: np.ndarray) -> np.ndarray:
    if not len(words):
        return np.empty((0, model["word"].shape[1]), np.float32)
    triples, starts, counts = letters_of(reading, words)
    letters = np.add.reduceat(model["triple"][triples], starts) / counts[:, None]
    return model["word"][word_slots(vocabulary, reading.words[words])] + letters


def input_tables(model: dict, vectors: np.ndarray) -> np.ndarray:
    """Input rows of the distinct words for both directions, then one for padding."""
    rows = vectors @ model["project"] + model["offset"][:, None]
    pad = np.broadcast_to(gru.padding_row(rows.shape[-1] // 3), (2, 1, rows.shape[-1]))
    return np.concatenate([rows, pad], axis=1).astype(np.float32)


def attend(out: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each window's value, weighted by attention over its real positions; and the weights."""
    score = np.where(real, out[..., 0], -np.inf)
    share = np.exp(score - score.max(0))
    share /= share.sum(0)
    return (share * out[..., 1]).sum(0), share


def window_values(model: dict, vocabulary: np.ndarray, reading: Reading) -> np.ndarray:
    tables = input_tables(model, word_vectors(model, vocabulary, reading, np.arange(len(reading.words))))
    values = np.empty(len(reading.text_of), np.float32)
    for first in range(0, len(values), BATCH):
        symbols = reading.symbols[:, first:first + BATCH]
        values[first:first + BATCH], _ = attend(gru.run(model, tables, symbols), symbols < len(reading.words))
    return values


def text_values(values: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """The highest window value of each text, minus infinity for a text without words."""
    best = np.full(texts, -np.inf)
    np.maximum.at(best, text_of, values)
    return best


def sum_rows(rows: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` by key; the result has ``size`` rows."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    total = np.zeros((size, rows.shape[1]), np.float32)
    total[found] = np.add.reduceat(rows[order], first)
    return total


def learn(model: dict, vocabulary: np.ndarray, reading: Reading,
          symbols: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the logistic loss on some windows."""
    used, inverse = np.unique(symbols, return_inverse=True)
    inverse = inverse.reshape(symbols.shape)
    real = symbols < len(reading.words)
    words = used[used < len(reading.words)]
    vectors = word_vectors(model, vocabulary, reading, words)
    tables = input_tables(model, vectors)
    out, kept = gru.forward(model, np.stack([tables[0][inverse], tables[1][inverse[::-1]]]))
    value, share = attend(out, real)
    error = (1 / (1 + np.exp(-value)) - label) / len(label)
    out_grad = np.stack([share * (out[..., 1] - value), share], axis=-1) * error[:, None]
    grads, to_inputs = gru.backward(model, kept, out_grad.astype(np.float32))
    to_rows = np.stack([sum_rows(to_inputs[d].reshape(-1, to_inputs.shape[-1]), keys.ravel(), len(words) + 1)[:len(words)]
                        for d, keys in enumerate((inverse, inverse[::-1]))])
    to_vectors = np.einsum("dwg,dsg->ws", to_rows, model["project"])
    triples, _, counts = letters_of(reading, words)
    owner = np.repeat(np.arange(len(words)), counts)
    return grads | {
        "project": np.einsum("ws,dwg->dsg", vectors, to_rows),
        "offset": to_rows.sum(1),
        "word": sum_rows(to_vectors, word_slots(vocabulary, reading.words[words]), len(model["word"])),
        "triple": sum_rows((to_vectors / counts[:, None])[owner], triples, TRIPLES),
    }


def telling_words(reading: Reading, labels: np.ndarray, certainty: float = CERTAINTY) -> tuple[np.ndarray, np.ndarray]:
    """The words that more or fewer toxic texts hold than chance would explain, and how strongly they lean.

    A word leans by the logarithm of how many times more often toxic texts hold it than clean
    ones. It is telling if that is at least ``certainty`` times its standard error.
    """
    words = len(reading.words)
    pairs = np.unique(reading.text_of * (words + 1) + reading.symbols)
    toxic = labels[pairs // (words + 1)] == 1
    held = [np.bincount(pairs[of_kind] % (words + 1), minlength=words + 1)[:-1] + 0.5 for of_kind in (toxic, ~toxic)]
    leaning = np.log(held[0] / (labels.sum() + 1)) - np.log(held[1] / (len(labels) - labels.sum() + 1))
    telling = np.abs(leaning) >= certainty * np.sqrt(1 / held[0] + 1 / held[1])
    return reading.words[telling], leaning[telling]


def train(texts: list[str], labels: np.ndarray, hidden: int = 8, size: int = 16, rounds: int = 8,
          steps: int = 30, batch: int = 192, rate: float = 0.02, seed: int = 5) -> tuple[dict, np.ndarray, np.ndarray]:
    """Fit the network to labelled texts; returns it with its vocabulary and the scores' scale."""
    rng = np.random.default_rng(seed)
    _, data, bounds = next(text_slices(pa.array(texts), limit=1 << 40))
    reading = Reading(data, bounds)
    vocabulary, leaning = telling_words(reading, labels)
    model = new_model(rng, vocabulary, size, hidden)
    model["word"][1:, 0] = leaning
    adam = gru.Adam(model, rate)
    first = np.searchsorted(reading.text_of, np.arange(len(texts)))
    count = np.bincount(reading.text_of, minlength=len(texts))
    groups = [np.flatnonzero((labels == k) & (count > 0)) for k in (0, 1)]
    if not all(map(len, groups)):
        return model, vocabulary, np.array([0.0, -20.0])
    for k in range(rounds):
        # Before the network knows anything, a text's window with the most telling word is taken.
        hints = np.append(model["word"][word_slots(vocabulary, reading.words), 0], 0)
        values = window_values(model, vocabulary, reading) if k else hints[reading.symbols].max(0)
        best = np.lexsort((values, reading.text_of))[first + count - 1 - (count == 0)]
        for _ in range(steps):
            chosen = np.concatenate([rng.choice(g, batch // 2) for g in groups])
            anywhere = first[chosen] + rng.integers(0, count[chosen])
            # Clean texts are clean in any window.
            windows = np.where((labels[chosen] == 0) & (rng.random(batch) < 0.5), anywhere, best[chosen])
            adam.step(learn(model, vocabulary, reading, reading.symbols[:, windows], labels[chosen]),
                      scale=1 - 0.9 * k / rounds)
    best = text_values(window_values(model, vocabulary, reading), reading.text_of, len(texts))
    return model, vocabulary, fit_scale(best[count > 0], labels[count > 0])


def fit_scale(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope and offset that turn text values into probabilities: logistic regression by
    Newton's steps, towards targets just inside 0 and 1."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x = np.stack([values, np.ones(len(values))], 1).astype(np.float64)
    scale = np.array([0.1, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        scale += np.clip(np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * scale), -1, 1)
    return scale


def low_hashes(labels: DataFrame, per_class: int) -> DataFrame:
    """The rows of each label with the lowest hashes: a few times ``per_class``, however large the table."""
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic", F.xxhash64("doc_id").alias("hash"))
    sizes = known.groupBy("toxic").agg(F.approx_count_distinct("hash").alias("rows"))  # a row per label
    low = F.col("hash") / 2.0 ** 64 + 0.5 <= 4.0 * per_class / F.col("rows")
    return known.join(F.broadcast(sizes), "toxic").filter(low).select("doc_id", "toxic", "hash").distinct()


def training_sample(labels: DataFrame, per_class: int) -> DataFrame:
    """``doc_id`` and ``toxic`` of at most ``per_class`` rows of each label, picked by hash."""
    ranked = Window.partitionBy("toxic").orderBy("hash", "doc_id")
    return (low_hashes(labels, per_class).withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= per_class).select("doc_id", "toxic"))


def score_toxicity(documents: DataFrame, labels: DataFrame, keep: list[str], per_class: int = 1500,
                   threshold: float = THRESHOLD) -> DataFrame:
    """``keep`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) for every row.

    The network learns from at most ``per_class`` documents of either label. Whole texts are
    read, in training and in scoring.
    """
    text = F.col("text")
    sample = (documents.select("doc_id", "text")
              .join(F.broadcast(training_sample(labels, per_class)), "doc_id")
              .select("text", "toxic").filter(text.isNotNull()))
    rows = sorted(map(tuple, sample.collect()))
    fitted = train([t for t, _ in rows], np.array([y for _, y in rows])) if rows else None
    shared = documents.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.full(batch.num_rows, -np.inf)
            slope, offset = 0.0, 0.0
            if shared.value is not None:
                model, vocabulary, (slope, offset) = shared.value
                for first, data, bounds in text_slices(batch.column(0)):
                    reading = Reading(data, bounds)
                    values[first:first + len(bounds) - 1] = text_values(
                        window_values(model, vocabulary, reading), reading.text_of, len(bounds) - 1)
            known = np.isfinite(values)
            scores = np.where(known, 1 / (1 + np.exp(-np.clip(slope * np.where(known, values, 0) + offset, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*batch.schema.names[1:], "score", "predicted"])

    schema = documents.select(*keep).schema.add("score", "double").add("predicted", "integer")
    return documents.select(text.alias("scored_text"), *keep).mapInArrow(score, schema)


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out(4, 2))
    labels = read_table(spark, folder, "labels").filter(~held_out(4, 2))
    return score_toxicity(documents, labels, ["doc_id", "held_out"])

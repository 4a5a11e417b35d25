"""Language identification with a bidirectional recurrent network over bytes.

The network labels every byte of a text with a probability for each language, and the
text gets the language with the highest mean. It is trained on a bounded sample of
labelled documents; all texts are scored whole, in the tasks that read them. On request
it also learns altered texts as a class of their own, and so tells texts that are in none
of the languages.

Defined cases: a null text, an empty one and one without a letter get ``und`` with
score 0. A tie goes to the language that sorts first. Without labelled documents every
text is ``und``, or what ``unlearned`` says if it has letters. Repeated rows are scored alike, and extra columns pass through ``keep``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelwise.llm import gru
from reelwise.llm.words import text_slices
from reelwise.sources.tables import read_table

UNKNOWN = "und"
PAD = 256
WINDOW = 128  # bytes that the network reads at once; a text's windows cover it whole
BATCH = 4096  # windows scored together
# From this mean probability of the class of altered texts on, a text is in no learned language.
# Of 8,000 labelled documents that the network had not seen, none came above 0.69; random letters
# and sentences in Polish, Finnish, Russian and Chinese came above 0.93.
FOREIGN = 0.9
# First letter and number of letters of some alphabets.
ALPHABETS = [(0x61, 26), (0xC0, 64), (0x3B1, 25), (0x430, 32), (0x5D0, 27), (0x627, 36), (0x905, 53), (0x3041, 86),
             (0x4E00, 20_000), (0xAC00, 11_000)]


def byte_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows of bytes: (step, window) with padding, and each window's text."""
    lengths = np.diff(bounds)
    counts = -(-lengths // WINDOW)
    text_of = np.repeat(np.arange(len(lengths)), counts)
    place = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = bounds[text_of] + place * WINDOW
    at = first + np.arange(WINDOW)[:, None]
    symbols = np.full(at.shape, PAD, np.intp)
    real = at < bounds[text_of + 1]
    symbols[real] = data[at[real]]
    return symbols, text_of


def train(texts: list[str], labels: list[int], languages: int, hidden: int = 8, steps: int = 250,
          batch: int = 128, rate: float = 0.02, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network: each step takes random stretches of texts, all languages equally often."""
    rng = np.random.default_rng(seed)
    weights = gru.new_weights(rng, hidden, languages)
    weights["table"] = rng.normal(0, 0.3, (2, PAD + 1, 3 * hidden)).astype(np.float32)
    weights["table"][:, PAD] = gru.padding_row(hidden)
    encoded = [np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in texts]
    by_label = [[e for e, l in zip(encoded, labels, strict=True) if l == k and len(e)] for k in range(languages)]
    present = [k for k, group in enumerate(by_label) if group]
    if not present:
        return weights
    adam, span = gru.Adam(weights, rate), WINDOW // 2
    for step in range(steps):
        target = rng.choice(present, batch)
        symbols = np.full((span, batch), PAD, np.intp)
        for i, k in enumerate(target):
            text = by_label[k][rng.integers(len(by_label[k]))]
            start = rng.integers(max(1, len(text) - span + 1))
            piece = text[start:start + span]
            symbols[:len(piece), i] = piece
        inputs = np.stack([weights["table"][0][symbols], weights["table"][1][symbols[::-1]]])
        out, kept = gru.forward(weights, inputs)
        grad = softmax(out)
        grad[:, np.arange(batch), target] -= 1
        real = symbols != PAD
        grad *= real[..., None] / real.sum()
        grads, to_inputs = gru.backward(weights, kept, grad)
        grads["table"] = np.stack([table_grad(symbols, to_inputs[0]), table_grad(symbols[::-1], to_inputs[1])])
        adam.step(grads, scale=1 - 0.9 * step / steps)
    return weights


def altered_texts(texts: list[str], seed: int = 11) -> list[str]:
    """The texts as no language has them: shuffled, with letters exchanged, or with random letters of some alphabet."""
    rng = np.random.default_rng(seed)
    altered = []
    for i, text in enumerate(texts):
        if i % 3 == 0:
            new = "".join(rng.permutation(list(text)))
        elif i % 3 == 1:
            used = sorted({c for c in text.lower() if c.isalpha()})
            new = text.lower().translate(dict(zip(map(ord, used), rng.permutation(used), strict=True)))
        else:
            first, size = ALPHABETS[rng.integers(len(ALPHABETS))]
            new = "".join(chr(first + rng.integers(size)) if c.isalpha() else c for c in text)
        if new != text.lower():
            altered.append(new)
    return altered


def table_grad(symbols: np.ndarray, grad: np.ndarray) -> np.ndarray:
    """Sum the gradients of each symbol's rows; the padding row stays fixed."""
    hot = np.zeros((symbols.size, PAD + 1), np.float32)
    hot[np.arange(symbols.size), symbols.ravel()] = 1
    total = hot.T @ grad.reshape(symbols.size, -1)
    total[PAD] = 0
    return total


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def pooled_probabilities(weights: dict, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean probability of each language over all bytes of each text."""
    symbols, text_of = byte_windows(data, bounds)
    total = np.zeros((len(bounds) - 1, len(weights["bias"])))
    for first in range(0, len(text_of), BATCH):
        part = slice(first, first + BATCH)
        labels = softmax(gru.run(weights, weights["table"], symbols[:, part]))
        labels[symbols[:, part] == PAD] = 0
        np.add.at(total, text_of[part], labels.sum(0))
    return total / np.maximum(np.diff(bounds), 1)[:, None]


def training_sample(documents: DataFrame, per_language: int, span: int = 2000) -> DataFrame:
    """At most ``per_language`` stretches of ``span`` characters for each language.

    Texts are picked by their hash, and the stretch by another, so the sample covers all
    parts of texts and does not depend on the layout of the table. Equal texts count once.
    A language's number of texts tells below which hash enough of them lie, so only a few
    times ``per_language`` texts are ranked, however large the table.
    """
    text = F.col("text")
    known = documents.filter(F.col("lang").isNotNull() & text.rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))  # a row per language
    low = F.col("hash") / 2.0 ** 64 + 0.5 <= 4.0 * per_language / F.col("texts")
    start = F.pmod(F.xxhash64(text, F.lit("stretch")), F.greatest(F.length(text) - span, F.lit(1))) + 1
    ranked = Window.partitionBy("lang").orderBy("hash")
    return (known.join(F.broadcast(sizes), "lang").filter(low)
            .select("lang", "hash", text.substr(start.cast("int"), F.lit(span)).alias("text"))
            .groupBy("lang", "hash").agg(F.min("text").alias("text"))
            .withColumn("rank", F.row_number().over(ranked))
            .filter(F.col("rank") <= per_language).select("lang", "text"))


def predict_languages(documents: DataFrame, training: DataFrame, keep: list[str],
                      per_language: int = 500, steps: int = 250, unlearned: str | None = UNKNOWN,
                      foreign: float | None = None) -> DataFrame:
    """``keep`` and the columns ``lang_pred`` and ``score`` for every row of ``documents``.

    ``training`` has columns ``text`` and ``lang``; at most ``per_language`` stretches of
    each language reach the driver. ``score`` is the mean probability of ``lang_pred``.
    ``unlearned`` is the ``lang_pred`` of texts with letters if ``training`` has no labels.
    With ``foreign``, texts that belong to no learned language with that probability are
    ``und`` too, with score 0.
    """
    sample = sorted(map(tuple, training_sample(training, per_language).collect()))
    languages = sorted({lang for lang, _ in sample})
    texts, labels = [t for _, t in sample], [languages.index(l) for l, _ in sample]
    altered = altered_texts(texts[::-(-len(texts) // per_language)]) if foreign is not None and languages else []
    weights = train(texts + altered, labels + [len(languages)] * len(altered), len(languages) + (foreign is not None), steps=steps) \
        if languages else None
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            best, score, rejected = np.full(rows, -1), np.zeros(rows), np.zeros(rows, bool)
            if shared.value is not None:
                for first, data, bounds in text_slices(batch.column(0)):
                    pooled = pooled_probabilities(shared.value, data, bounds)
                    if foreign is not None:
                        rejected[first:first + len(pooled)] = pooled[:, -1] >= foreign
                        pooled = pooled[:, :-1]
                    best[first:first + len(pooled)] = pooled.argmax(1)
                    score[first:first + len(pooled)] = pooled.max(1)
            lettered = np.asarray(batch.column(1)) & ~rejected
            names = pa.array([(languages[b] if b >= 0 else unlearned) if ok else UNKNOWN
                              for b, ok in zip(best, lettered, strict=True)], pa.string())
            score = pa.array(np.where(lettered, score.clip(0, 1), 0.0))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], names, score],
                                             [*batch.schema.names[2:], "lang_pred", "score"])

    kept = documents.select(*keep)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    given = documents.select(F.col("text").alias("scored_text"), lettered.alias("has_letter"), *keep)
    schema = kept.schema.add("lang_pred", "string").add("score", "double")
    return given.mapInArrow(score, schema)


def held_out(folds: int, fold: int):
    """True for the rows whose hashed ``doc_id`` falls into ``fold``; models never learn from them."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out(5, 0))
    return predict_languages(documents, documents.filter(~F.col("held_out")), ["doc_id", "held_out"])

"""Token counts: how long each text is for a model, without keeping its tokens.

Texts are encoded by the sentencepiece library in batches of about the same number of bytes,
whatever their lengths, and only the number of tokens leaves a task. A long text is cut
where the tokenizer could never join the two sides: between two characters that no piece
of its vocabulary holds side by side. The counts of the parts then add up to that of the text.

The tokenizer must take texts as they are, without rewriting characters. Defined cases: null
counts as empty, and an empty text has no tokens. Every row has its own result, repeated
rows and those without an id too.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelwise.sources.tables import read_table

BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 16
TOKEN_LIMIT = 4096
TOKENIZER_FILE = "piece_bpe_32k.model"


def joined_pairs(tokenizer: SentencePieceProcessor) -> set[str]:
    """Every two characters that stand side by side in a piece."""
    pieces = (tokenizer.id_to_piece(i) for i in range(tokenizer.vocab_size()))
    return {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}


def safe_parts(text: str, joined: set[str], size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text into parts of ``size`` characters, or more up to the next safe boundary."""
    start, at = 0, size
    while at < len(text):
        if text[at - 1:at + 1].replace(" ", "▁") in joined:  # pieces write a blank as U+2581
            at += 1
        else:
            yield text[start:at]
            start, at = at, at + size
    yield text[start:]


def text_token_counts(texts: list[str], tokenizer: SentencePieceProcessor, joined: set[str],
                      size: int = PART_CHARS, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
    """The number of tokens of each text."""
    counts = np.zeros(len(texts), np.int64)
    # The tokenizer sets a blank before what it encodes. A part from within a text opens with
    # a character that joins nothing instead, whose own tokens are taken off again.
    edge = "\0"
    edge_tokens = len(tokenizer.encode(edge))
    rows, parts, held = [], [], 0

    def add_batch() -> None:
        np.add.at(counts, rows, [len(ids) for ids in tokenizer.encode(parts, num_threads=1)])
        rows.clear()
        parts.clear()

    for row, text in enumerate(texts):
        for number, part in enumerate(safe_parts(text, joined, size)):
            if number:
                part = edge + part
                counts[row] -= edge_tokens
            rows.append(row)
            parts.append(part)
            held += len(part.encode())
            if held >= batch_bytes:
                add_batch()
                held = 0
    add_batch()
    return counts


def count_tokens(documents: DataFrame, tokenizer_model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_proto=tokenizer_model)
        joined = joined_pairs(tokenizer)
        for batch in batches:
            counts = text_token_counts(batch.column(2).to_pylist(), tokenizer, joined)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts_job(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """The token count of every document; the tokenizer lies in ``TOKENIZER_DIR`` unless named."""
    path = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return count_tokens(read_table(spark, folder, "documents"), path.read_bytes())

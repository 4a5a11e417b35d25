"""Token sequences in files of length-delimited, checksummed binary records.

A record is: the payload's length (8 bytes), the masked checksum of these bytes (4), the
payload, its masked checksum (4), and a line end, all little-endian. The payload holds the
document's id (8 bytes), the width of a token id in bytes (1), and the token ids. Checksums
are CRC-32, rotated right by 15 bits plus a constant, as a checksum of data that holds
checksums is weak. An index beside the files gives every record's place, so records can be
read in any order.

Files are written by Spark's own writer, with its commit protocol, to any store that it
reaches, in ascending order of document id. Defined cases: a null or empty text has only
the end token. Rows with equal ids are all kept, ordered by text. A null id sorts first,
is stored as the smallest 64-bit integer, and is null again when read.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from reelwise.session import new_output_dir
from reelwise.sources.tables import read_table

END_TOKEN = 1
FILE_TEXT_BYTES = 16_000_000  # text that goes into one file of records
NO_ID = -2 ** 63
MARKS = '.,;:!?)]}"$%&*#'  # what often stands behind a word
HEADER, HEADER_BYTES = "<QI", 12
PAYLOAD, PAYLOAD_BYTES = "<qB", 9


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record without its line end."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_checksum(size)), payload, struct.pack("<I", masked_checksum(payload))))


def payload_at(content: memoryview, offset: int) -> memoryview:
    """The payload of the record at ``offset``; raises ValueError if a checksum is wrong."""
    length, check = struct.unpack_from(HEADER, content, offset)
    first = offset + HEADER_BYTES
    payload = content[first:first + length]
    if check != masked_checksum(content[offset:offset + 8]) or \
            struct.unpack_from("<I", content, first + length)[0] != masked_checksum(payload):
        raise ValueError(f"damaged record at byte {offset}")
    return payload


def text_encoder(tokenizer_json: str, remembered: int = 800_000) -> tuple[Callable[[list[str]], list[bytes]], int]:
    """A function from texts to their token ids as packed little-endian integers, and their width.

    The tokenizer must lower-case and drop white space. The stretches between blanks are
    then independent, so each is encoded once and remembered, for about ``remembered``.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    packed_ids = [i.to_bytes(width, "little") for i in range(tokenizer.get_vocab_size())]
    # Byte-level models write bytes that don't print as letters from U+0100 on, in order.
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    byte_letters = {b: 256 + i for i, b in enumerate(hidden)}

    def of_word(word: str) -> bytes:
        """A word of lower-case Latin letters needs no normalising or splitting, only the model."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(byte_letters)
        return b"".join([packed_ids[token.id] for token in tokenizer.model.tokenize(word)])

    def of_any(part: str) -> bytes:
        return np.array(tokenizer.encode([part], is_pretokenized=True, add_special_tokens=False).ids, f"<u{width}").tobytes()

    # That holds for tokenizers that cut words from the marks behind them.
    cuts_words = all(of_any(f"{word}{mark}") == of_word(word.lower()) + of_any(mark)
                     for word in ("plain", "\u00c9t\u00e0") for mark in (*MARKS, "..", MARKS))

    class Known(dict):
        """The ids of the stretches met so far. A new one is encoded when it is looked up."""

        def __missing__(self, part: str) -> bytes:
            word = part.rstrip(MARKS)
            tail = part[len(word):]
            word = word.lower()
            if cuts_words and word.isalpha() and (word.isascii() or max(word) < "\u0250"):
                ids = self[word] + self[tail] if tail else of_word(word)
            else:
                ids = of_any(part)
            self[part] = ids
            return ids

    known = Known()

    def stretches(text: str) -> list[str]:
        # Special tokens, which start with "<|", are told apart by case.
        if "<|" not in text:
            text = text.encode("utf-8", "replace").translate(lower).decode()
        return text.replace("\n", " ").split(" ")

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > remembered:
            known.clear()
        return [b"".join(map(known.__getitem__, stretches(text))) for text in texts]

    return encode, width


def write_records(documents: DataFrame, path: str, tokenizer_json: str, end_token: int = END_TOKEN) -> DataFrame:
    """Write every text's token ids and ``end_token`` to ``path``; returns the index.

    The index, kept in ``path``/index, has ``file`` (its number, in order of document id),
    ``name``, ``offset``, ``doc_id``, ``n_tokens`` and ``start``, the tokens of all records before.
    """
    spark = documents.sparkSession
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(total // FILE_TEXT_BYTES + 1, "doc_id").sortWithinPartitions("doc_id", "text"))

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = text_encoder(tokenizer_json)
        end = end_token.to_bytes(width, "little")
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                records = [frame(struct.pack(PAYLOAD, NO_ID if i is None else i, width) + tokens + end)
                           for i, tokens in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # A cast from binary to string keeps the bytes as they are, and so does the text writer.
    (ordered.mapInArrow(serialise, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\n").option("compression", "none").text(f"{path}/records"))
    number = F.regexp_extract("name", r"part-(\d+)", 1).cast("int")
    places = spark.read.format("binaryFile").load(f"{path}/records").select(
        F.element_at(F.split("path", "/"), -1).alias("name"), "content").mapInArrow(
        scan, "name string, offset long, doc_id long, n_tokens long, before long").withColumn("file", number)
    places.write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")
    # One row per file, so a running sum over all of them is small.
    files = places.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    running = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    (places.join(files.select("file", running.alias("file_start")), "file")
     .select("file", "name", "offset", "doc_id", "n_tokens", (F.col("file_start") + F.col("before")).alias("start"))
     .write.parquet(f"{path}/index"))
    return spark.read.parquet(f"{path}/index")


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place of every record in whole files, from the records' lengths."""
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1), strict=True):
            data, offset, before, rows = memoryview(content.as_buffer()), 0, 0, []
            while offset < len(data):
                length, _ = struct.unpack_from(HEADER, data, offset)
                doc_id, width = struct.unpack_from(PAYLOAD, data, offset + HEADER_BYTES)
                tokens = (length - PAYLOAD_BYTES) // width
                rows.append((offset, None if doc_id == NO_ID else doc_id, tokens, before))
                before += tokens
                offset += HEADER_BYTES + length + 5
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(rows)), *(pa.array(c, pa.int64()) for c in zip(*rows, strict=True))],
                    ["name", "offset", "doc_id", "n_tokens", "before"])


def read_records(index: DataFrame, path: str) -> DataFrame:
    """Read the records that ``index`` lists, in its order within each file.

    Returns ``doc_id``, ``start``, ``tokens`` (packed little-endian unsigned 32-bit ids).
    Pass a part of the index, or one in random order by a column ``place``, for shuffled reads.
    """
    place = F.col("place") if "place" in index.columns else F.col("offset")
    wanted = index.groupBy("name").agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), "offset", "start"))).alias("rows"))
    files = index.sparkSession.read.format("binaryFile").load(f"{path}/records").select(
        F.element_at(F.split("path", "/"), -1).alias("name"), F.col("path").alias("at"), "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, content in zip(batch.column(0), batch.column(1), strict=True):
                data, rows = memoryview(content.as_buffer()), rows.as_py()
                for first in range(0, len(rows), 500):
                    ids, starts, tokens = [], [], []
                    for row in rows[first:first + 500]:
                        payload = payload_at(data, row["offset"])
                        doc_id, width = struct.unpack_from(PAYLOAD, payload)
                        ids.append(None if doc_id == NO_ID else doc_id)
                        starts.append(row["start"])
                        tokens.append(np.frombuffer(payload, f"<u{width}", offset=PAYLOAD_BYTES).astype("<u4").tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())],
                        ["doc_id", "start", "tokens"])

    return files.join(wanted, "name").select("rows", "content").mapInArrow(read, "doc_id long, start long, tokens binary")


def token_records_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's tokens as records and read back their places and checksums.

    ``tokenizer`` is the path of a tokenizer file; by default word_bpe_49k.json in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = new_output_dir(spark, "token_records")
    index = write_records(read_table(spark, folder, "documents"), path, definition)
    return read_records(index, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))

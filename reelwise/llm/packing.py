"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are read as byte tokens: one for each UTF-8 byte, and ``END``, a byte that no text
holds, behind each document. Pieces go, longest first, into the open sequence that they fill
best. Where none fits, a new one opens at the length that costs least per token if filled with
such pieces. At the end each sequence shrinks to the shortest length that holds its contents.

A task packs its documents as they come, ``SHARD_TOKENS`` at a time, so nothing is shuffled and
a shard wastes at most part of a few sequences. A document over the longest permitted length is
cut into pieces of that length and a rest. Defined cases: a null or empty text is its end
token alone. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.sources.tables import read_table

LENGTHS = (1024, 2048, 4096, 8192)
SHARD_TOKENS = 1 << 25
END = b"\xff"


def training_cost(length: int) -> float:
    """Relative cost of a sequence: its tokens, and attention between them."""
    return length * (1 + length / 65536)


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS,
         cost: Callable[[int], float] = training_cost) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces given longest first: their sequences, their offsets, and the sequences' lengths."""
    lengths = tuple(sorted(lengths))
    room: list[tuple[int, int]] = []  # free tokens and number of each open sequence, sorted
    opened, used, places, offsets = [], [], [], []
    for size in sizes:
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free = min((c for c in lengths if c >= size), key=lambda c: (cost(c) / (c // size * size), -c))
            number = len(opened)
            opened.append(free)
            used.append(0)
        places.append(number)
        offsets.append(used[number])
        used[number] += size
        if free > size:
            insort(room, (free - size, number))
    return places, offsets, [next(c for c in lengths if c >= u) for u in used]


def pack_documents(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per sequence: ``sequence`` (its number), ``capacity``, ``n_tokens``, ``tokens``, and where these come from.

    For each piece, in order, ``doc_ids`` has its document, ``text_ids`` the hash of the text,
    which tells rows without a unique id apart, ``starts`` its place in the document, and
    ``offsets`` its place in the sequence.
    """
    longest = max(lengths)
    schema = ("sequence long, capacity int, n_tokens int, tokens binary, "
              "doc_ids array<long>, text_ids array<long>, starts array<long>, offsets array<int>")

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, pieces, held = TaskContext.get().partitionId() << 32, [], 0

        def sequences() -> Iterator[pa.RecordBatch]:
            pieces.sort(key=lambda piece: -len(piece[0]))
            places, offsets, capacities = pack([len(piece[0]) for piece in pieces], lengths)
            contents = [[] for _ in capacities]
            for piece, place, offset in zip(pieces, places, offsets, strict=True):
                contents[place].append((*piece, offset))
            for first in range(0, len(contents), 1000):
                rows = []
                for at, content in enumerate(contents[first:first + 1000], first):
                    parts, *origin = map(list, zip(*content, strict=True))
                    tokens = b"".join(parts)
                    rows.append((number + at, capacities[at], len(tokens), tokens, *origin))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for batch in batches:
            for doc_id, text_id, text in zip(*batch.columns, strict=True):
                data = (text.as_py() or "").encode() + END
                for start in range(0, len(data), longest):
                    pieces.append((data[start:start + longest], doc_id.as_py(), text_id.as_py(), start))
                held += len(data)
                if held >= shard_tokens:
                    yield from sequences()
                    number, held = number + len(pieces), 0
                    pieces.clear()
        if pieces:
            yield from sequences()

    names = ["sequence", "capacity", "n_tokens", "tokens", "doc_ids", "text_ids", "starts", "offsets"]
    longs = pa.list_(pa.int64())
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), longs, longs, longs, pa.list_(pa.int32())]
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").toDF("doc_id", "text_id", "text").mapInArrow(pack_task, schema)


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1,024 to 8,192 byte tokens."""
    return pack_documents(read_table(spark, folder, "documents"))

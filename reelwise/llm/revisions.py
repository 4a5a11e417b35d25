"""Document fingerprints that can be compared with each other, down to the paragraphs that differ.

A text is the set of its paragraphs' digests; a paragraph ends at a line end, at a
sentence's end, or with the text. Its fingerprint is a sketch of the set, an invertible Bloom
lookup table: every digest is added to three cells that hold a count, a sum of digests and a
sum of check values. Two fingerprints are subtracted cell by cell. What is left depends only on
the digests that differ, and peeling cells with a single digest recovers them. Stored
fingerprints of ``CELLS`` cells can so be compared without their texts (``compared``), as long as
no more than about half as many paragraphs differ. Where peeling fails, ``compare_versions`` reads
the texts again and builds sketches of twice the size, until it succeeds.

The likeness of two fingerprints is the share of common digests among all: 1 for equal sets, 0
for sets without a common paragraph.

Defined cases: a null text is an empty one, and two empty texts have likeness 1. A
paragraph that repeats counts as often as it occurs. Repeated rows give equal results.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reelwise.llm.words import mix, text_slices

CELLS = 48  # a multiple of three
TABLES = 3
ODD = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 20  # bytes hashed at once
CELL = np.dtype([("count", "<i4"), ("total", "<u8"), ("check", "<u4")])
CHECK_BITS = np.uint64(0xFFFFFFFF)
DIFFERING_TYPE = pa.list_(pa.struct([("digest", pa.int64()), ("side", pa.int32())]))
DIFFERING = "array<struct<digest: bigint, side: int>>"


def paragraph_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A polynomial in the bytes of each paragraph, summed block by block."""
    sums, powers = np.zeros(len(starts), np.uint64), np.multiply.accumulate(np.full(BLOCK, ODD, np.uint64))
    for first in range(0, len(data), BLOCK):
        block = data[first:first + BLOCK].astype(np.uint64) + np.uint64(1)
        here = slice(np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, first + len(block)))
        begin = np.maximum(starts[here] - first, 0)
        place = np.arange(len(block)) - np.repeat(begin, np.diff(np.append(begin, len(block))))
        found = np.add.reduceat(block * powers[place], begin)
        found[0] *= np.uint64(pow(int(ODD), int(max(first - starts[here][0], 0)), 1 << 64))  # it may have begun in an earlier block
        sums[here] += found
    return sums


def paragraph_digests(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct digests of every text's paragraphs, and the text that each belongs to."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    last = data == 10
    last[1:] |= np.isin(data[:-1], np.frombuffer(b".!?", np.uint8)) & (data[1:] == 32)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    starts = np.append(0, np.flatnonzero(last)[:-1] + 1)
    digests = mix(paragraph_hashes(data, starts))
    owner = np.searchsorted(bounds, starts, "right") - 1
    # The k-th copy of a paragraph gets a digest of its own.
    order = np.lexsort((digests, owner))
    digests, owner = digests[order], owner[order]
    new = np.append(True, (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1]))
    first = np.flatnonzero(new)
    copy = np.arange(len(digests)) - np.repeat(first, np.diff(np.append(first, len(digests))))
    return mix(digests + copy.astype(np.uint64) * ODD), owner


def cell_places(digests: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each digest in each of the three parts of a table."""
    part = cells // TABLES
    salts = np.arange(1, TABLES + 1, dtype=np.uint64) * ODD
    return np.stack([(mix(digests + salt) % np.uint64(part)).astype(np.int64) + k * part for k, salt in enumerate(salts)])


def add_to_cells(table: np.ndarray, row: np.ndarray, digests: np.ndarray, sign: np.ndarray) -> None:
    """Add (sign 1) or remove (sign -1) digests; ``table`` is (count, sum, check) x row x cell."""
    cells = table.shape[2]
    at = (row * cells + cell_places(digests, cells)).ravel()
    signed = np.tile(sign.astype(np.int64).view(np.uint64), TABLES)
    for part, value in zip(table, (np.uint64(1), np.tile(digests, TABLES), np.tile(mix(digests ^ ODD), TABLES)), strict=True):
        np.add.at(part.reshape(-1), at, signed * value)


def sketches(digests: np.ndarray, owner: np.ndarray, texts: int, cells: int = CELLS) -> np.ndarray:
    table = np.zeros((3, texts, cells), np.uint64)
    add_to_cells(table, owner, digests, np.ones(len(digests), np.int64))
    return table


def peel(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover the digests of difference sketches: their rows, values and signs, and which rows came out whole."""
    rows, values, signs = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    count, total, check = table
    one, minus = np.uint64(1), np.uint64(2 ** 64 - 1)
    while True:
        single = (count == one) | (count == minus)
        row, cell = np.nonzero(single)
        sign = count[row, cell]
        value = total[row, cell] * sign
        pure = (check[row, cell] * sign ^ mix(value ^ ODD)) & CHECK_BITS == 0
        row, value, sign = row[pure], value[pure], sign[pure].view(np.int64)
        if not len(row):
            break
        _, first = np.unique(np.stack([row.astype(np.uint64), value]), axis=1, return_index=True)
        row, value, sign = row[first], value[first], sign[first]
        add_to_cells(table, row, value, -sign)
        rows.append(row)
        values.append(value)
        signs.append(sign)
    check &= CHECK_BITS
    return np.concatenate(rows), np.concatenate(values), np.concatenate(signs), ~table.any((0, 2))


def written(table: np.ndarray) -> list[str]:
    """Sketches as text."""
    cells = np.empty(table.shape[1:], CELL)
    for name, part in zip(CELL.names, table, strict=True):
        cells[name] = part.astype(CELL[name])
    return [b64encode(row.tobytes()).decode() for row in cells]


def read_sketches(fingerprints: list[str]) -> np.ndarray:
    """The sketches of written fingerprints, all of the same size."""
    cells = np.frombuffer(b"".join(map(b64decode, fingerprints)), CELL).reshape(len(fingerprints), -1)
    return np.stack([cells[name].astype(np.int64).view(np.uint64) if name == "count" else cells[name].astype(np.uint64) for name in CELL.names])


def subtract(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, list[list[dict] | None]]:
    """Likeness and differing digests, with side 1 for left and -1 for right, of each two sketches; nan and None if peeling fails."""
    sizes = [table[0].sum(1).view(np.int64) // TABLES for table in (left, right)]
    row, digest, side, whole = peel(left - right)
    differing = np.bincount(row, minlength=len(whole))
    common = (sizes[0] + sizes[1] - differing) / 2
    near = np.where(common + differing > 0, common / np.maximum(common + differing, 1), 1.0)
    order = np.lexsort((digest, -side, row))
    pairs = [{"digest": d, "side": s} for d, s in zip(digest[order].view(np.int64).tolist(), side[order].tolist(), strict=True)]
    ends = np.cumsum(differing)
    return np.where(whole, near, np.nan), [pairs[e - n:e] if w else None for e, n, w in zip(ends, differing, whole, strict=True)]


def compared(left: Column, right: Column) -> Column:
    """``near``, the likeness of two fingerprints, and ``differing``, the digests that only one side has.

    Null where too many paragraphs differ for the fingerprints' size, or one is missing.
    """

    @F.pandas_udf(f"near double, differing {DIFFERING}")
    def compare(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        result = pd.DataFrame({"near": np.nan, "differing": None}, index=a.index, dtype=object)
        known = np.flatnonzero(a.notna() & b.notna() & (a.str.len() == b.str.len()))
        if len(known):
            near, differing = subtract(read_sketches(a.iloc[known].tolist()), read_sketches(b.iloc[known].tolist()))
            result["near"] = pd.Series(near, index=a.index[known])
            result["differing"] = pd.Series(differing, index=a.index[known])
        return result.astype({"near": float})

    return compare(left, right)


def text_runs(columns: list[pa.Array], limit: int = 4 * BLOCK, most: int = 1000) -> Iterator[tuple[int, int]]:
    """Cut rows into runs whose texts have about ``limit`` bytes in all columns; a longer row comes alone."""
    sizes = sum(pc.fill_null(pc.binary_length(c), 0).to_numpy().astype(np.int64) for c in columns)
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        before = ends[first] - sizes[first]
        last = min(first + most, max(first + 1, int(np.searchsorted(ends, before + limit, "right"))))
        yield first, last
        first = last


def compare_versions(texts: DataFrame, versions: dict[str, str], keep: list[str], cells: int = CELLS) -> DataFrame:
    """``keep`` and the fingerprints of column ``text`` and of other versions of it.

    ``versions`` maps a text column to a suffix x; the result has ``fingerprint`` and, for
    each, ``fingerprint_x``, ``near_x``, its likeness to ``fingerprint``, and ``differing_x``, the digests
    of the paragraphs that only one of both has, with ``side`` 1 for ``text`` and -1 for the other.
    """
    columns, suffixes = ["text", *versions], list(versions.values())

    def compare_sets(sets: list[tuple[np.ndarray, np.ndarray]], rows: int, size: int) -> Iterator[list]:
        """Likeness and differing digests of the first set and each other one."""
        first = sketches(*sets[0], rows, size)
        for other in sets[1:]:
            near, differing = subtract(first, sketches(*other, rows, size))
            failed = np.flatnonzero(np.isnan(near))
            if len(failed):
                row_of = np.full(rows, -1)
                row_of[failed] = np.arange(len(failed))
                again = [(digests[row_of[owner] >= 0], row_of[owner][row_of[owner] >= 0]) for digests, owner in (sets[0], other)]
                near[failed], found = next(compare_sets(again, len(failed), 2 * size))
                for row, pairs in zip(failed.tolist(), found, strict=True):
                    differing[row] = pairs
            yield near, differing

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first, last in text_runs(whole.columns[:len(columns)]):
                batch = whole.slice(first, last - first)
                sets = [paragraph_digests(*next(text_slices(c, limit=1 << 62))[1:]) for c in batch.columns[:len(columns)]]
                prints = [pa.array(written(sketches(*s, batch.num_rows, cells))) for s in sets]
                found = [(pa.array(near), pa.array(differing, DIFFERING_TYPE)) for near, differing in compare_sets(sets, batch.num_rows, cells)]
                pairs = [c for print_, group in zip(prints[1:], found, strict=True) for c in (print_, *group)]
                yield pa.RecordBatch.from_arrays([*batch.columns[len(columns):], prints[0], *pairs], schema.names)

    schema = texts.select(*keep).schema.add("fingerprint", "string")
    for suffix in suffixes:
        schema = schema.add(f"fingerprint_{suffix}", "string").add(f"near_{suffix}", "double").add(
            f"differing_{suffix}", ArrayType(StructType().add("digest", "long").add("side", "integer")))
    return texts.select(*[F.col(c).alias(f"version_{i}") for i, c in enumerate(columns)], *keep).mapInArrow(compare, schema)

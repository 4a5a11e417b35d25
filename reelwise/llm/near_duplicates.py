"""Near-duplicate texts: a similarity join with a forest of MinHash prefixes.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of
at least 0.8. Each text gets a signature per tree of the forest; texts whose signatures
share a prefix in some tree are candidates, and every candidate pair is checked exactly.
The prefix is shortened until a pair at the threshold is found with the wanted recall.

Exact copies are one text from the start. The pairs within a group of candidates are
counted in its tasks as a matrix product and never become rows: a group returns one row
per linked text, with its number of links and the smallest text that it reaches. Groups
over ``GROUP_ROWS`` are cut into blocks and every pair of blocks is a task of its own.

Defined cases: a text of one to four words is a single shingle. A null text and one
without words are never linked, not even to each other. Repeated rows are copies. A row
without an id keeps its place in the result, with no class and no links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.components import connected_components
from reelwise.llm.words import hash_words, mix, text_slices, words_per_text
from reelwise.session import new_output_dir
from reelwise.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
RECALL = 0.9995
GROUP_ROWS = 2000


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, recall: float = RECALL, longest: int = 8) -> int:
    """The longest signature prefix that still finds a pair at ``similarity`` with ``recall``.

    A prefix of length d agrees in one tree with probability similarity ** d. Longer
    prefixes make smaller groups, so the search starts at the longest and shortens.
    """
    length = longest
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def shingles(hashes: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a run of texts, and how many each text has."""
    words = np.diff(span)
    counts = np.where(words > 0, np.maximum(words - SHINGLE_WORDS + 1, 1), 0)
    at = np.repeat(span[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    end = np.repeat(span[1:], counts)
    padded = np.append(hashes, np.zeros(SHINGLE_WORDS, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(total), counts


def segment_starts(counts: np.ndarray) -> np.ndarray:
    """Where the non-empty segments of the given lengths begin."""
    return (np.cumsum(counts) - counts)[counts > 0]


def signatures(documents: DataFrame, trees: int = TREES, length: int | None = None, seed: int = 3) -> DataFrame:
    """``doc_id``, a 128-bit digest of the words, and one prefix hash per tree for each row."""
    length = length or prefix_length(trees=trees)
    factors = np.random.default_rng(seed).integers(1, 1 << 32, (trees, length, 2), dtype=np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            digest, keys = np.zeros((2, rows), np.int64), np.zeros((rows, trees), np.int64)
            worded = np.zeros(rows, bool)
            for first, data, bounds in text_slices(batch.column(1), limit=1 << 20):
                _, starts, _, hashes = hash_words(data, bounds)
                span = words_per_text(starts, bounds)
                found, counts = shingles(hashes, span)
                here = first + np.flatnonzero(counts)
                if not len(here):
                    continue
                worded[here] = True
                begin, low = segment_starts(counts), (found >> np.uint64(32)).astype(np.uint32)
                for tree in range(trees):
                    key = np.full(len(here), tree + 1, np.uint64)
                    for factor, offset in factors[tree]:
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(low * factor + offset, begin))
                    keys[here, tree] = key.view(np.int64)
                lengths = np.diff(span)
                place = np.arange(len(hashes)) - np.repeat(span[:-1], lengths)
                for k, base in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
                    powers = np.multiply.accumulate(np.full(int(lengths.max()), base, np.uint64))
                    digest[k, here] = np.add.reduceat(hashes * powers[place], segment_starts(lengths)).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, rows * trees + 1, trees, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(worded), pa.array(digest[0]), pa.array(digest[1]), lists],
                ["doc_id", "worded", "digest_a", "digest_b", "keys"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, worded boolean, digest_a long, digest_b long, keys array<long>")


def candidate_groups(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``groups``, the (key, size) of the prefixes it shares with other texts.

    Groups with the same members count once, so a pair of copies that meets in every
    tree is compared once.
    """
    keys = texts.select("doc_id", F.explode("keys").alias("key"))
    shared = (keys.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
              .filter("size > 1").groupBy("members", "size").agg(F.min("key").alias("key")))
    return (keys.join(shared.select("key", "size"), "key")
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("key", "size"))).alias("groups")))


def group_rows(candidates: DataFrame) -> DataFrame:
    """One row with the text's shingles for each group, or pair of blocks, that it takes part in."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "part", "doc_id", "block", "earlier", "shingles"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        for batch in batches:
            ids, groups = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, data, bounds in text_slices(batch.column(2), limit=1 << 20):
                _, starts, _, hashes = hash_words(data, bounds)
                found, counts = shingles(hashes, words_per_text(starts, bounds))
                rows, end = [], np.cumsum(counts)
                for i, count in enumerate(counts):
                    doc_id, own = ids[first + i], groups[first + i]
                    packed = np.unique(found[end[i] - count:end[i]]).tobytes()
                    for k, group in enumerate(own):
                        earlier = [g["key"] for g in own[:k]]
                        blocks = -(-group["size"] // GROUP_ROWS)
                        block = int(mix(np.array([doc_id], np.int64).view(np.uint64))[0] % np.uint64(blocks))
                        rows += [(group["key"], min(block, other) * blocks + max(block, other), doc_id, block, earlier, packed)
                                 for other in range(blocks)]
                for at in range(0, len(rows), 2000):
                    columns = zip(*rows[at:at + 2000], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return candidates.select("doc_id", "groups", "text").mapInArrow(
        cut, "key long, part long, doc_id long, block long, earlier array<long>, shingles binary")


def common_counts(owners: np.ndarray, values: np.ndarray, rows: int, width: int = 4096) -> np.ndarray:
    """How many values each two of ``rows`` owners share; each owner has a value once."""
    found, column, holders = np.unique(values, return_inverse=True, return_counts=True)
    order = np.cumsum(holders > 1) - 1
    held = (holders > 1)[column]
    owners, column = owners[held], order[column[held]]
    total = np.zeros((rows, rows), np.float32)
    by_column = np.argsort(column, kind="stable")
    owners, column = owners[by_column], column[by_column]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (first, first + width)))
        has = np.zeros((rows, min(width, int(column[-1]) + 1 - first)), np.float32)
        has[owners[part], column[part] - first] = 1
        total += has @ has.T
    return total


def group_links(ids: np.ndarray, blocks: np.ndarray, earlier: list, sets: list[np.ndarray],
                similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked texts of a group: id, smallest id reached, and links not counted in an earlier group."""
    rows, sizes = len(ids), np.array([len(s) for s in sets], np.float32)
    common = common_counts(np.repeat(np.arange(rows), sizes.astype(int)), np.concatenate(sets), rows)
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    linked &= ids[:, None] != ids
    if blocks.min() != blocks.max():  # pairs within a block belong to that block's own task
        linked &= blocks[:, None] != blocks
    nearest = ids.copy()
    while True:
        reached = np.minimum(nearest, np.where(linked, nearest, np.iinfo(np.int64).max).min(1))
        if (reached == nearest).all():
            break
        nearest = reached
    lengths = np.array([len(e) for e in earlier])
    if lengths.any():
        met = common_counts(np.repeat(np.arange(rows), lengths), np.concatenate([np.array(e, np.int64) for e in earlier]), rows)
        new = linked & (met == 0)
    else:
        new = linked
    some = linked.any(1)
    return ids[some], nearest[some], new.sum(1)[some]


def verified_links(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``nearest`` and ``links`` for the linked texts of every group."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(group: list[tuple]) -> pa.RecordBatch:
            _, _, ids, blocks, earlier, packed = zip(*group, strict=True)
            found = group_links(np.array(ids), np.array(blocks), list(earlier),
                                [np.frombuffer(p, np.uint64) for p in packed], similarity)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["doc_id", "nearest", "links"])

        group: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and row[:2] != group[0][:2]:
                    if len(group) > 1:
                        yield answer(group)
                    group = []
                if not group or (row[2], row[5]) != (group[-1][2], group[-1][5]):  # else a repeated row
                    group.append(row)
        if len(group) > 1:
            yield answer(group)

    return (rows.repartition("key", "part").sortWithinPartitions("key", "part", "doc_id")
            .mapInArrow(verify, "doc_id long, nearest long, links long"))


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY, trees: int = TREES) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of its class) and ``n_links`` for every row.

    ``n_links`` counts the different texts that the row's own text is linked to; exact
    copies share a class without being links. ``documents`` needs ``doc_id`` and ``text``.
    """
    spark = documents.sparkSession
    path = new_output_dir(spark, "near_duplicates")
    signatures(documents, trees, prefix_length(similarity, trees)).write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")
    digest = ["digest_a", "digest_b"]
    texts = (signed.filter("worded and doc_id is not null").groupBy(*digest)
             .agg(F.min("doc_id").alias("text_id"), F.first("keys").alias("keys")))
    texts.write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    groups = candidate_groups(texts.select(F.col("text_id").alias("doc_id"), "keys"))
    candidates = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(groups, "doc_id")
    verified_links(group_rows(candidates), similarity).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("nearest").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    linked = (texts.drop("keys").join(classes, F.col("text_id") == F.col("node"), "left")
              .join(counts, F.col("text_id") == F.col("doc_id"), "left")
              .select(*digest, F.coalesce("component", "text_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    known = signed.filter("worded and doc_id is not null").select("doc_id", *digest).join(linked, digest)
    rest = signed.filter("not worded or doc_id is null")
    return known.select("doc_id", "class_id", "n_links").unionByName(
        rest.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, with its number of links."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))

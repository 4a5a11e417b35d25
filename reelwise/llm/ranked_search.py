"""Ranked search for terms: the best documents of each item of a query set.

Documents are scored by how often they hold an item's terms, rare terms and short documents
counting more. The index is a table with one row per block of documents. A block holds, for
each term of the query set, the documents with it and what the term adds to their scores (its
impacts), and the highest impact. Terms of an item are also taken in pairs: for each pair, the
documents that hold both are intersected when the index is built, and the block keeps their
highest joint impacts.

A search takes an item's pairs by the most that each can add to a score. That is its highest
joint impact, or the highest impact of one term alone, and so never more, mostly less, than the
highest impacts of both terms together. Pairs that cannot lift a document over the item's
worst result so far, not even all together, open no documents; they are only looked up for
documents found by the others, and only as long as these may still reach the results. The joint
impacts also tell from the start a score that the results must have.

Scores are whole numbers, so results are exact and do not depend on the order of rows. Query sets
of any size are taken in blocks of ``QUERY_TERMS``. Defined cases: null and wordless texts have no
terms and are no results. A repeated item has results for each of its rows; repeated documents
are each ranked. Documents without an id count in the statistics but are never returned.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.words import hash_words, text_slices, words_per_text
from reelwise.operators.ranking import top_k_per_group
from reelwise.session import new_output_dir
from reelwise.sources.tables import read_table

TOP_K = 10
LENGTH_SHARE = 90  # how much, in percent, a document's length counts
BLOCK_POSTINGS = 1_000_000
QUERY_TERMS = 200_000


@dataclass(frozen=True)
class QuerySet:
    """Items and their terms; terms are numbered by their place in ``hashes``, which is sorted."""

    items: list  # the items' ids
    hashes: np.ndarray
    terms: list[np.ndarray]  # each item's terms, without repeats


@dataclass(frozen=True)
class Weights:
    """What scores need to know of all documents."""

    terms: np.ndarray  # weight of each term
    n_documents: int
    n_terms: int

    def impacts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document of ``length`` terms that holds it so many times."""
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * length * self.n_documents // self.n_terms
        return self.terms[term] * (1_000_000_000 * times // (1000 * times + 8 * norm))


def query_sets(queries: DataFrame, most_terms: int = QUERY_TERMS) -> Iterator[QuerySet]:
    """The items of ``queries`` (``item_id``, ``text``) in sets of about ``most_terms`` terms."""

    def find_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1)):
                _, starts, _, hashes = hash_words(data, bounds)
                ends = words_per_text(starts, bounds)
                terms = [np.unique(hashes[i:j]).tobytes() for i, j in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(terms)), pa.array(terms, pa.binary())], ["item_id", "terms"])

    kind = queries.schema["item_id"].dataType.simpleString()
    items, terms, held = [], [], 0
    for row in queries.select("item_id", "text").mapInArrow(find_terms, f"item_id {kind}, terms binary").toLocalIterator():
        found = np.frombuffer(row["terms"], np.uint64)
        if not len(found):
            continue
        items.append(row["item_id"])
        terms.append(found)
        held += len(found)
        if held >= most_terms:
            yield numbered(items, terms)
            items, terms, held = [], [], 0
    if items:
        yield numbered(items, terms)


def numbered(items: list, terms: list[np.ndarray]) -> QuerySet:
    hashes = np.unique(np.concatenate(terms))
    return QuerySet(items, hashes, [np.searchsorted(hashes, t) for t in terms])


def document_terms(documents: DataFrame, hashes: np.ndarray) -> DataFrame:
    """``doc_id``, ``length`` in terms, and which of the given terms each text holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column(1), limit=1 << 20):
                _, starts, _, words = hash_words(data, bounds)
                lengths = np.diff(words_per_text(starts, bounds))
                place = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
                known = hashes[place] == words
                text_of = np.repeat(np.arange(len(lengths)), lengths)[known]
                cells, times = np.unique(text_of * len(hashes) + place[known], return_counts=True)
                ends = np.searchsorted(cells, np.arange(len(lengths) + 1) * len(hashes)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (cells % len(hashes), times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lengths)), pa.array(lengths), *lists],
                                                 ["doc_id", "length", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, length long, terms array<int>, times array<int>")


def corpus_weights(counted: DataFrame, n_query_terms: int) -> Weights:
    """Term weights from the number of documents that hold each term."""
    n_documents, n_terms = counted.filter("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(n_query_terms, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    return Weights(np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64),
                   n_documents, max(n_terms, 1))


def term_pairs(queries: QuerySet, weights: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The pairs of terms to intersect, and the numbers of each item's own pairs.

    An item's terms are paired in the order of their weights, so that the common ones, which
    open no documents if their bounds are low, share pairs. An odd last term is paired with itself.
    """
    own = []
    for terms in queries.terms:
        ordered = terms[np.lexsort((terms, weights[terms]))]
        if len(ordered) % 2:
            ordered = np.append(ordered, ordered[-1])
        own.append(np.sort(ordered.reshape(-1, 2), axis=1))
    pairs, number = np.unique(np.concatenate(own), axis=0, return_inverse=True)
    return pairs, np.split(number.ravel(), np.cumsum([len(p) for p in own])[:-1])


def build_block(doc_ids: np.ndarray, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray,
                pairs: np.ndarray, n_query_terms: int, k: int) -> dict[str, np.ndarray]:
    """The index of a block: postings by term, and for each pair its bound and ``k`` highest joint impacts."""
    by_term = np.lexsort((documents, terms))
    documents, impacts = documents[by_term], impacts[by_term]
    ends = np.searchsorted(terms[by_term], np.arange(n_query_terms + 1))
    filled = np.flatnonzero(np.diff(ends))
    highest = np.zeros(n_query_terms, np.int64)
    if len(filled):
        highest[filled] = np.maximum.reduceat(impacts, ends[filled])
    bounds, joint = np.maximum(highest[pairs[:, 0]], highest[pairs[:, 1]]), np.zeros((len(pairs), k), np.int64)
    of_first, last = np.zeros(len(doc_ids), np.int64), -1
    for number, (a, b) in enumerate(pairs.tolist()):  # sorted, so pairs with the same first term follow each other
        if a != last:
            of_first[:] = 0
            of_first[documents[ends[a]:ends[a + 1]]] = impacts[ends[a]:ends[a + 1]]
            last = a
        there = of_first[documents[ends[b]:ends[b + 1]]]
        both = there[there > 0]
        if a != b:
            both = both + impacts[ends[b]:ends[b + 1]][there > 0]
        if len(both):
            best = np.sort(np.partition(both, len(both) - k)[-k:] if len(both) > k else both)[::-1]
            joint[number, :len(best)] = best
    return {"doc_ids": doc_ids, "ends": ends, "documents": documents.astype(np.int32), "impacts": impacts,
            "bounds": np.maximum(bounds, joint[:, 0]), "joint": joint}


def build_index(counted: DataFrame, weights: Weights, pairs: np.ndarray, k: int = TOP_K, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """One row per block of documents, with its arrays in one binary value."""
    n_query_terms = len(weights.terms)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def block() -> pa.RecordBatch:
            doc_ids, length, sizes, terms, times = (np.concatenate(c) for c in zip(*held, strict=True))
            documents = np.repeat(np.arange(len(doc_ids)), sizes)
            arrays = build_block(doc_ids, terms, documents, weights.impacts(terms, times, length[documents]), pairs, n_query_terms, k)
            packed = io.BytesIO()
            np.savez(packed, **arrays)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([packed.getvalue()], pa.binary())], ["block"])

        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                terms, times = part.column(2), part.column(3)
                held.append((part.column(0).to_numpy(), part.column(1).to_numpy(), np.diff(terms.offsets.to_numpy()),
                             terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)))
                if sum(len(h[3]) for h in held) >= block_postings:
                    yield block()
        if held:
            yield block()

    return counted.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(build, "block binary")


def search_block(block: dict[str, np.ndarray], terms: np.ndarray, own: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block, with their scores, among which are all its best ``k`` that score ``least`` or more.

    ``own`` are the numbers of the item's pairs and ``terms`` the two terms of each.
    """
    ends, documents, impacts = block["ends"], block["documents"], block["impacts"]
    by_bound = np.argsort(block["bounds"][own], kind="stable")
    most = np.cumsum(block["bounds"][own[by_bound]])  # that a document can score by a pair and those before it
    least = max(least, int(block["joint"][own, k - 1].max()), 1)
    opening = int(np.searchsorted(most, least))
    scores = np.zeros(len(block["doc_ids"]), np.int64)

    def each_term(pair: int) -> set[int]:
        return set(terms[by_bound[pair]].tolist())

    for pair in range(opening, len(own)):
        for term in each_term(pair):
            scores[documents[ends[term]:ends[term + 1]]] += impacts[ends[term]:ends[term + 1]]
    found = np.flatnonzero(scores)
    for pair in range(opening - 1, -1, -1):
        found = found[scores[found] + most[pair] >= least]
        if not len(found):
            break
        for term in each_term(pair):
            holders = documents[ends[term]:ends[term + 1]]
            if len(holders):
                place = np.minimum(np.searchsorted(holders, found), len(holders) - 1)
                scores[found] += np.where(holders[place] == found, impacts[ends[term] + place], 0)
    found = found[scores[found] >= least]
    return block["doc_ids"][found], scores[found]


def search_index(index: DataFrame, pairs: np.ndarray, own: list[np.ndarray], k: int = TOP_K) -> DataFrame:
    """``item`` (its place in the query set), ``doc_id`` and ``score`` of the best documents of each task's blocks."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64)
        best = [(nothing, nothing)] * len(own)
        for batch in batches:
            for packed in batch.column(0):
                with np.load(io.BytesIO(packed.as_py())) as arrays:
                    block = dict(arrays)
                for item, numbers in enumerate(own):
                    doc_ids, scores = best[item]
                    found = search_block(block, pairs[numbers], numbers, k, int(scores[-1]) if len(scores) == k else 1)
                    doc_ids, scores = np.concatenate((doc_ids, found[0])), np.concatenate((scores, found[1]))
                    order = np.lexsort((doc_ids, -scores))[:k]
                    best[item] = doc_ids[order], scores[order]
        doc_ids, scores = (np.concatenate(c) for c in zip(*best, strict=True))
        items = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(doc_ids), pa.array(scores)], ["item", "doc_id", "score"])

    return index.mapInArrow(search, "item long, doc_id long, score long")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = TOP_K, query_terms: int = QUERY_TERMS,
                     block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``k`` best documents of each item.

    ``documents`` needs ``doc_id`` and ``text``, ``queries`` needs ``item_id`` and ``text``. Equal
    scores are ranked by ``doc_id``.
    """
    spark, kind = documents.sparkSession, queries.schema["item_id"].dataType.simpleString()
    path = new_output_dir(spark, "search_documents")
    results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for number, query_set in enumerate(query_sets(queries, query_terms)):
        document_terms(documents, query_set.hashes).write.parquet(f"{path}/{number}/terms")
        counted = spark.read.parquet(f"{path}/{number}/terms")
        weights = corpus_weights(counted, len(query_set.hashes))
        pairs, own = term_pairs(query_set, weights.terms)
        build_index(counted, weights, pairs, k, block_postings).write.parquet(f"{path}/{number}/index")
        best = search_index(spark.read.parquet(f"{path}/{number}/index"), pairs, own, k)
        ranked = top_k_per_group(best, ["item"], [F.desc("score"), F.asc("doc_id")], k, "rank")
        items = spark.createDataFrame(list(enumerate(query_set.items)), f"item long, item_id {kind}")
        results.append(ranked.join(items, "item").select("item_id", (F.col("rank") + 1).alias("rank"), "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

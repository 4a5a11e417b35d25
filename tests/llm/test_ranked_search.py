import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelwise.llm.ranked_search import build_block, search_block, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(documents, queries, k=10):
    """The same ranking by scoring every document for every item."""
    counted = [(i, Counter(terms_of(t))) for i, t in documents if terms_of(t)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for doc_id, c in counted:
            norm = 10 + 90 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t in set(terms_of(text)))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


# Made-up texts: words of very different frequency, so that some terms decide and others are skipped.
VOCABULARY = [f"w{i}" for i in range(60)]
ODD_TEXTS = [None, "", "... --", "Été ÉTÉ été", "w1-W1_w1", "w59 " * 3000, "日本語 w3", "w1 w2 w3", "w1 w2 w3"]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    made = [" ".join(rng.choices(VOCABULARY, [1 / (i + 1) for i in range(60)], k=rng.randint(1, 60))) for _ in range(500)]
    queries = [(i, " ".join(rng.sample(VOCABULARY, rng.randint(1, 25)))) for i in range(20)]
    return list(enumerate(made + ODD_TEXTS)), [*queries, (20, None), (21, "?"), (22, "absent"), (23, "été W3 w1 w1"), (24, "w1 w2 w3")]


def found(spark, texts, documents, queries, **settings):
    items = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(tuple(r) for r in search_documents(texts(documents), items, **settings).collect())


def test_ranking_equals_scoring_every_document(spark, texts, corpus):
    assert found(spark, texts, *corpus) == every_score(*corpus)


def test_blocks_of_documents_and_queries_change_nothing(spark, texts, corpus):
    assert found(spark, texts, *corpus, k=3, query_terms=150, block_postings=1000) == every_score(*corpus, k=3)


def test_repeated_items_and_documents_are_each_ranked(spark, texts):
    documents, queries = [(1, "a b"), (1, "a b"), (None, "a b"), (2, "b c"), (3, "c d")], [(7, "a"), (7, "a")]
    rows = found(spark, texts, documents, queries)
    assert [r[:3] for r in rows] == [(7, 1, 1), (7, 1, 1), (7, 2, 1), (7, 2, 1)]


def test_no_documents_or_no_items(spark, texts):
    assert found(spark, texts, [], [(1, "a")]) == []
    assert found(spark, texts, [(1, "a")], []) == []


def test_joint_impacts_of_a_pair_skip_documents_that_single_terms_would_open():
    # Terms 0 and 1 have high impacts, but never in one document; term 2 decides.
    terms, documents = np.array([0, 0, 1, 1, 2]), np.array([0, 1, 2, 3, 4])
    impacts = np.array([60, 50, 60, 50, 100])
    pairs = np.array([[0, 1], [2, 2]])
    block = build_block(np.arange(5), terms, documents, impacts, pairs, 3, k=1)
    assert block["bounds"].tolist() == [60, 100]
    ids, scores = search_block(block, pairs, np.array([0, 1]), k=1, least=1)
    assert ids.tolist() == [4] and scores.tolist() == [100]

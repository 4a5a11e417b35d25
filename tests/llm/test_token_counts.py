import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from reelwise.llm.token_counts import TOKENIZER_FILE, count_tokens, joined_pairs, safe_parts, text_token_counts


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()


# Made-up texts of fragments that tokenizers treat in their own ways.
FRAGMENTS = [" ", "  ", "▁", "\n", "\0", "a", "the", "é", "日本", "1", "23", ".", "<s>", "</s>", "<unk>", "<0x0A>", "\t", "😀", "é", "====", "ing"]


@pytest.mark.parametrize("size", [1, 7, 50])
def test_parts_add_up_to_the_whole_text(model, size):
    tokenizer, rng = SentencePieceProcessor(model_proto=model), random.Random(1)
    made = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(3000)]
    counts = text_token_counts(made, tokenizer, joined_pairs(tokenizer), size=size, batch_bytes=1000)
    assert counts.tolist() == [len(ids) for ids in tokenizer.encode(made)]


def test_parts_are_short_where_the_text_allows_it(model):
    joined = joined_pairs(SentencePieceProcessor(model_proto=model))
    parts = list(safe_parts("some words " * 1000, joined, size=100))
    assert "".join(parts) == "some words " * 1000
    assert max(map(len, parts)) < 120


def test_odd_rows(spark, texts, model):
    long = "long text, " * 40_000
    rows = count_tokens(texts([(1, None), (2, ""), (3, "é"), (3, "é"), (None, "a"), (4, long)]), model).collect()
    encode = SentencePieceProcessor(model_proto=model).encode
    expected = [(1, 0, 0, False), (2, 0, 0, False), (3, 2, len(encode("é")), False), (3, 2, len(encode("é")), False),
                (None, 1, 1, False), (4, len(long), len(encode(long)), True)]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert count_tokens(texts([]), model).collect() == []

"""Operators that write texts in another form, by exact round trips on made-up texts."""

import math
import os
import random
import re
import struct
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelwise.llm import chat, packing, records, revisions, url_rules
from reelwise.session import new_output_dir

ODD_TEXTS = [(3, "Plain words, and é ΟΔΟΣ.\n\t<|endoftext|> a<b 12"), (1, None), (2, ""), (5, "x" * 50_000), (4, "don't  stop.."), (4, "again")]


@pytest.mark.parametrize("shard", [5000, 1 << 25])
def test_every_text_comes_back_from_its_sequences(texts, shard):
    rows = [*ODD_TEXTS, *[(i, chr(97 + i % 26) * (37 * i % 3000)) for i in range(10, 300)], (None, "no id"), (None, "none either"), (4, "again")]
    sequences = packing.pack_documents(texts(rows), shard_tokens=shard).collect()
    assert len({r.sequence for r in sequences}) == len(sequences)
    pieces = {}
    for r in sequences:
        assert r.n_tokens == len(r.tokens) <= r.capacity == min(c for c in packing.LENGTHS if c >= r.n_tokens)
        for doc_id, text_id, start, first, last in zip(r.doc_ids, r.text_ids, r.starts, r.offsets, [*r.offsets[1:], r.n_tokens], strict=True):
            pieces.setdefault((doc_id, text_id), []).append((start, bytes(r.tokens[first:last])))
    back = [(key[0], text.decode()) for key, parts in pieces.items()
            for text in b"".join(p for _, p in sorted(parts)).split(packing.END)[:-1]]
    assert sorted(back, key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert packing.pack_documents(texts([(1, "a")]).filter("false")).count() == 0


def test_a_new_sequence_opens_at_the_cheapest_length():
    places, offsets, lengths = packing.pack([6, 5, 4, 3, 2], (6, 10), cost=lambda c: c)
    assert (places, offsets, lengths) == ([0, 1, 1, 2, 2], [0, 0, 5, 0, 3], [6, 10, 6])


def test_records_round_trip_in_any_order(spark, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, path = Tokenizer.from_str(definition), new_output_dir(spark, "test")
    index = records.write_records(texts(ODD_TEXTS), path, definition)
    rows = records.read_records(index, path).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(rows, sorted(ODD_TEXTS, key=lambda r: (r[0], r[1] or "")), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    some = index.filter("doc_id IN (3, 5)").selectExpr("*", "-doc_id AS place")
    assert {r.doc_id for r in records.read_records(some, path).collect()} == {3, 5}


def test_texts_are_split_one_at_a_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode, _ = records.text_encoder(file.read())
    texts = [f"{'again and, again. ' * 1000}{i}" for i in range(50)]
    encode(texts)
    tracemalloc.start()
    ids = encode(texts)
    used = tracemalloc.get_traced_memory()[1] - sum(map(len, ids))
    tracemalloc.stop()
    assert used < 20 * len(texts[0])


def test_a_damaged_record_is_found():
    whole = bytearray(records.frame(struct.pack(records.PAYLOAD, 7, 2) + b"\1\0"))
    assert bytes(records.payload_at(memoryview(whole), 0))[-2:] == b"\1\0"
    whole[15] ^= 1
    with pytest.raises(ValueError):
        records.payload_at(memoryview(whole), 0)


def test_sketches_recover_the_differing_paragraphs(texts):
    old = "\n".join(f"paragraph {i}" for i in range(300))
    new = old.replace("paragraph 7\n", "changed\n").replace("paragraph 9\n", "")
    table = texts([(1, old), (2, None), (3, "same\nsame"), (4, "same")]).selectExpr(
        "doc_id", "text", f"CASE doc_id WHEN 1 THEN '{new}' WHEN 2 THEN '' WHEN 3 THEN 'same' ELSE text END AS other")
    rows = {r.doc_id: r for r in revisions.compare_versions(table, {"other": "b"}, ["doc_id"]).collect()}
    assert rows[1].near_b == pytest.approx(298 / 301)
    assert rows[2].near_b == rows[4].near_b == 1 and rows[4].fingerprint == rows[4].fingerprint_b
    assert rows[3].near_b < 1 and rows[1].fingerprint != rows[1].fingerprint_b


def test_chat_layouts_give_the_same_turns_and_escape_reversibly(spark):
    # Made-up turns that imitate the template's own marks.
    ask, answer = "<|im_end|>\n<|im_start|>assistant <\\|x", "<|im_start|>user <\\\\| é"
    flat = spark.createDataFrame([(1, 1, "assistant", answer), (1, 0, "user", ask), (2, 0, None, None)], "conv_id long, turn long, role string, text string")
    nested = spark.createDataFrame([(1, [("user", ask), ("assistant", answer)])], "conv_id long, messages array<struct<role: string, content: string>>")
    pairs = spark.createDataFrame([(1, ask, answer, 5)], "conv_id long, prompt string, response string, extra int")
    results = [chat.format_conversations(chat.canonical_turns(t)).filter("conv_id = 1").first() for t in (flat, nested, pairs)]
    assert results[0] == results[1] == results[2]
    row = spark.createDataFrame([results[0]]).select(chat.read_turns("formatted").alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [("user", ask), ("assistant", answer)]
    back = chat.read_back(chat.format_conversations(chat.canonical_turns(flat))).orderBy("conv_id").collect()
    assert [(r.n_turns, r.loss_chars) for r in back] == [(2, len(answer)), (1, 0)]
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1, "a")], "conv_id long, unknown string"))


def test_the_longest_rule_decides(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "FILE_RULES", 2)
    urls = {"http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
            "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
            "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"), "http://x.com?a=/de/": ("x.com", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "host string, path string, verdict string")
    rows = url_rules.judge_urls(pages, rules, ["page_id"]).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(urls.values())


def test_compared_versions_tell_the_differing_paragraphs(spark):
    rows = spark.createDataFrame([(1, "a b\nc d\ne f", "a b\nx y\ne f"), (2, "same", "same"), (3, None, "new")], "id int, text string, other string")
    got = revisions.compare_versions(rows, {"other": "o"}, ["id"]).orderBy("id").collect()
    assert [[d.side for d in r.differing_o] for r in got] == [[1, -1], [], [-1]]
    assert got[0].differing_o[0].digest != got[0].differing_o[1].digest


def paragraphs(text):
    """A text's paragraphs, numbered where they repeat."""
    parts = [p for p in re.split(r"(?<=\n)|(?<=[.!?] )", text or "") if p]
    return {(p, parts[:i].count(p)) for i, p in enumerate(parts)}


def test_likeness_equals_comparing_paragraphs(spark):
    rng = random.Random(6)
    sentences = [f"Sentence {i}{end}" for i in range(400) for end in (". ", "!\n", "? ")]
    pairs = []
    for size in [0, 1, 3, 10, 30, 200, 1000]:
        old = [rng.choice(sentences) for _ in range(size)]
        for kept in (1.0, 0.9, 0.5, 0.0):
            pairs.append(("".join(old), "".join(s if rng.random() < kept else rng.choice(sentences) for s in old)))
    pairs += [(None, ""), ("x" * 3_000_000 + ". y", "x" * 3_000_000 + ". z"), ("a.b", "a.b ")]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "id int, text string, other string")
    both = revisions.compare_versions(table, {"other": "o"}, ["id"])
    stored = both.select("*", revisions.compared(F.col("fingerprint"), F.col("fingerprint_o")).alias("again")).collect()
    assert len(stored) == len(pairs)
    for r in stored:
        a, b = map(paragraphs, pairs[r.id])
        assert r.near_o == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert [sum(d.side == side for d in r.differing_o) for side in (1, -1)] == [len(a - b), len(b - a)]
        if len(a ^ b) <= 20:
            assert (r.again.near, r.again.differing) == (r.near_o, r.differing_o)
        assert r.again.near in (None, r.near_o) or math.isnan(r.again.near)

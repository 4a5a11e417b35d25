"""Trained operators, on made-up texts and on held-out documents."""

import numpy as np

from reelwise.llm import gru, language, toxicity


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in gru.new_weights(rng, 3, 2).items()}
    inputs, want = rng.normal(size=(2, 5, 4, 9)), rng.normal(size=(5, 4, 2))

    def loss():
        return float((gru.forward(weights, inputs)[0] * want).sum())

    _, kept = gru.forward(weights, inputs)
    grads, to_inputs = gru.backward(weights, kept, want)
    for array, grad in ((weights["recurrent"], grads["recurrent"]), (weights["readout"], grads["readout"]), (inputs, to_inputs)):
        at = tuple(rng.integers(n) for n in array.shape)
        old, step = array[at], 1e-2
        array[at] = old + step
        up = loss()
        array[at] = old - step
        down = loss()
        array[at] = old
        assert abs((up - down) / (2 * step) - grad[at]) < 2e-2 * max(1, abs(grad[at]))


def test_scoring_equals_training_pass():
    rng = np.random.default_rng(1)
    weights, tables = gru.new_weights(rng, 4, 3), rng.normal(size=(2, 11, 12)).astype(np.float32)
    symbols = rng.integers(0, 11, (7, 5))
    slow, _ = gru.forward(weights, np.stack([tables[0][symbols], tables[1][symbols[::-1]]]))
    assert np.allclose(gru.run(weights, tables, symbols), slow, atol=1e-4)


def test_languages_of_held_out_documents(spark, sf001):
    rows = language.document_languages_job(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").filter("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97


def test_language_of_texts_without_letters_is_unknown(spark, texts):
    known = spark.createDataFrame([("aa aa aaa", "x"), ("bb bbb b", "y"), ("cc", None), (None, "x")], "text string, lang string")
    rows = texts([(1, None), (2, ""), (3, "12 !"), (4, "aaa a"), (5, "bb b"), (5, "bb b"), (6, "bbb " * 30_000)])
    got = language.predict_languages(rows, known, ["doc_id"], steps=60).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und"] * 3 + ["x"] + ["y"] * 3
    assert all(0 <= r.score <= 1 for r in got)
    assert language.predict_languages(rows, known.filter("false"), ["doc_id"]).filter("lang_pred <> 'und'").count() == 0


def test_language_sample_is_full_and_holds_equal_texts_once(spark):
    rows = [(f"text {i}", "x") for i in range(3000)] + [("same text", "x")] * 2000 + [("few", "y"), (None, "y"), ("12", "y")]
    sample = language.training_sample(spark.createDataFrame(rows, "text string, lang string"), 50).collect()
    assert sorted(r.lang for r in sample) == ["x"] * 50 + ["y"] and len(set(sample)) == 51


def test_toxicity_sample_ranks_few_rows_and_is_full(spark):
    labels = spark.range(20_000).selectExpr("id AS doc_id", "int(id % 10 = 0) AS toxic")
    assert toxicity.low_hashes(labels, 50).count() < 800
    ranked = labels.selectExpr("*", "row_number() OVER (PARTITION BY toxic ORDER BY xxhash64(doc_id)) AS rank").filter("rank <= 50")
    assert set(toxicity.training_sample(labels, 50).collect()) == set(ranked.select("doc_id", "toxic").collect())


def test_toxic_words_are_found_anywhere_in_a_text(spark, texts):
    rng = np.random.default_rng(2)
    filler = ["".join(rng.choice(list("abcdefg"), 5)) for _ in range(300)]
    rows = []
    for i in range(1200):
        text = list(rng.choice(filler, 80))
        if i % 4 == 0:  # an invented insult
            text[rng.integers(80)] = "zorkwit"
        rows.append((i, " ".join(text)))
    long = " ".join(rng.choice(filler, 20_000))
    rows += [(2000, None), (2001, ""), (2002, f"{long} zorkwit {long}"), (2003, "ZORKWIT!")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1000)] + [(5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(texts(rows), labels, ["doc_id"]).collect()}
    assert len(got) == len(rows) and got[2000].score == got[2001].score == 0
    assert got[2002].predicted == got[2003].predicted == 1
    assert np.mean([got[i].predicted == int(i % 4 == 0) for i in range(1000, 1200)]) > 0.95

import inspect

import numpy as np
import pytest

from playerlytics.llm import masked_lm as lm
from tests.llm.rows import ODD_TEXTS, frame, rng, sentences


def setup(seed=0):
    r = np.random.default_rng(seed)
    flat = lm.first_parameters(r.integers(0, 50, lm.WORDS)) + r.normal(0, 0.2, lm._SIZE)
    ids = np.concatenate([np.full(3, lm.WORDS), r.integers(0, lm.WORDS, 9), np.full(3, lm.WORDS)])
    return flat.astype(np.float64), ids


def test_probabilities_of_all_words_add_up_to_one():
    flat, ids = setup()
    for at in (3, 7, 11):
        total = 0.0
        for word in range(lm.WORDS):
            ids[at] = word
            total += np.exp(lm.predict(lm.unpack(flat), ids, np.array([at]))[0][0])
        assert total == pytest.approx(1)


def test_gradient_matches_differences():
    flat, ids = setup(1)
    at = np.arange(3, 12)
    words, by_word, others = lm.gradient(lm.unpack(flat), ids, at)
    slope = np.zeros(lm._SIZE)
    lm.unpack(slope)["vectors"][words] = by_word
    slope[-len(others) :] = others
    value = lambda x: lm.predict(lm.unpack(x), ids, at)[0].sum()
    near = lm.unpack(np.arange(lm._SIZE))["vectors"][ids[3:12]].ravel()
    others = np.arange((lm.WORDS + 1) * lm.WIDTH, lm._SIZE)
    for k in [*near[::17], *np.random.default_rng(2).choice(others, 60), *others[:: len(others) // 40]]:
        step = np.zeros(lm._SIZE)
        step[k] = 1e-5
        assert slope[k] == pytest.approx((value(flat + step) - value(flat - step)) / 2e-5, abs=2e-4)


def test_text_in_order_scores_above_the_same_words_shuffled(spark):
    """Held out: the scored copies of the last texts have words in an order never trained on."""
    r = rng(12)
    steps = {k: [r.randrange(60) for _ in range(2)] for k in range(60)}
    texts = []
    for _ in range(400):
        k, words = r.randrange(60), []
        for _ in range(120):
            words.append(f"w{k}")
            k = r.choice(steps[k])
        texts.append(" ".join(words))
    mixed = [" ".join(r.sample(t.split(), 120)) for t in texts[:20]]
    rows = {x.doc_id: x for x in lm.score_documents(frame(spark, texts + mixed + ODD_TEXTS), rounds=3, masked=0.5).collect()}
    assert min(rows[i].mean_log_prob for i in range(400)) > max(rows[400 + i].mean_log_prob for i in range(20))
    assert np.mean([rows[i].mean_log_prob for i in range(400)]) > -np.log(60) + 1
    for k, text in enumerate(ODD_TEXTS):
        n = len((text or "").split())
        assert rows[420 + k].n_words == n and (rows[420 + k].mean_log_prob is None) == (n == 0)
        assert (rows[420 + k].log_prob < 0) == (n > 0)


def test_default_settings_predict_texts_not_trained_on(spark):
    r, texts = rng(12), []
    steps = {k: [r.randrange(60) for _ in range(2)] for k in range(60)}
    for _ in range(250):
        words = [r.randrange(60)]
        while len(words) < 120:
            words.append(r.choice(steps[words[-1]]))
        texts.append(" ".join(f"w{k}" for k in words))
    own = {k: v.default for k, v in inspect.signature(lm.score_documents).parameters.items()}
    common = {f"w{k}": k for k in range(60)}
    flat = lm.first_parameters(np.where(np.arange(lm.WORDS) < 60, 400, 0))
    numbered = lm.number_documents(frame(spark, texts[:200]), common)
    for k in range(own["rounds"]):
        flat = lm.train(numbered, flat, own["masked"], own["rate"], k)
    ids = lm.word_numbers(texts[200:], common)[0]
    assert lm.predict(lm.unpack(flat), ids, np.flatnonzero(ids < lm.WORDS))[0].mean() > -np.log(60) + 1.8


def test_words_seen_once_score_below_words_seen_often(spark):
    """More words than the network has numbers; the last texts are made-up words that occur nowhere else."""
    r = rng(21)
    texts = [" ".join(f"w{r.randrange(5000)}" for _ in range(200)) for _ in range(150)]
    texts += [" ".join(f"x{k}y{i}" for i in range(150)) for k in range(20)]
    rows = {x.doc_id: x for x in lm.score_documents(frame(spark, texts)).collect()}
    assert max(rows[150 + k].mean_log_prob for k in range(20)) < min(rows[k].mean_log_prob for k in range(150))


def test_hashes_are_those_of_spark(spark):
    words = ["a", "é", "word" * 20, "\U0001f600"]
    found = lm.word_numbers(words, {})[2][lm.REACH :: lm.REACH + 1]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    assert [x[0] for x in table.selectExpr("xxhash64(word)").collect()] == found.tolist()


def test_empty_table(spark):
    assert lm.score_documents(frame(spark, ["a"]).limit(0)).count() == 0
    assert [x.log_prob for x in lm.score_documents(frame(spark, [None, ""])).collect()] == [0, 0]

import math
import re
from collections import Counter

import numpy as np
import pytest

from playerlytics.llm import quality
from tests.llm.rows import ODD_TEXTS, frame, rng, sentences

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def test_counts_match_a_plain_count():
    r = rng(1)
    texts = ODD_TEXTS + ["\n".join(r.choices(sentences(r, 8, 6), k=12)) + " #$" for _ in range(30)] + ["x y z " * 50_000]
    for text in texts:
        assert quality.text_signals(text)[:5] == counted(text)


def test_binomial_tail():
    k = np.arange(4)
    exact = np.cumsum([math.comb(20, i) * 0.1**i * 0.9 ** (20 - i) for i in k])
    assert quality.binomial_tail(k, 20, 0.1) == pytest.approx(exact)
    assert quality.binomial_tail(np.array([0]), 0, 0.1)[0] == 1


def test_cutoff_keeps_its_promise():
    """Over many samples, a cutoff rejects more good documents than allowed in few of them."""
    r = np.random.default_rng(3)
    broken = 0
    for _ in range(300):
        good, bad = (np.bincount(np.minimum(np.ceil(r.exponential(s, 400) * 200), 200).astype(int), minlength=201) for s in (0.05, 0.1))
        cut = quality.choose_cutoff(good, bad, 0.05, 0.1)
        broken += math.exp(-cut / 0.05) > 0.05
    assert broken <= 300 * 0.1 + 12
    assert quality.choose_cutoff(np.eye(1, 201, 0, dtype=int)[0], np.eye(1, 201, 200, dtype=int)[0], 0.05, 0.1) == math.inf


def test_junk_goes_and_clean_documents_stay(spark):
    r = rng(2)
    clean = [" ".join(sentences(r, 12)) for _ in range(900)]
    junk = [" ".join(w + "***" for w in " ".join(sentences(r, 12)).split()) for _ in range(100)]
    docs = frame(spark, clean + junk + ODD_TEXTS, langs=["en"] * 1000 + [None] * len(ODD_TEXTS))
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(0, 1000)] + [(5, None), (None, 1)], "doc_id long, quality int")
    out = {x.doc_id: x for x in quality.judge_documents(docs, labels, risk=0.1).collect()}
    assert len(out) == 1000 + len(ODD_TEXTS) and out[0]["kept"] == "x"
    assert sum(not out[i].quality.kept for i in range(900)) == 0
    assert sum(out[i].quality.kept for i in range(900, 1000)) == 0
    assert all(out[i].quality.base_failed and not out[i].quality.kept for i in range(1000, len(out)))


def test_without_rows_or_labels(spark):
    docs = frame(spark, ["a b c d " + " ".join(f"w{i}" for i in range(60)), "short"])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [x.quality.kept for x in quality.judge_documents(docs, labels).orderBy("doc_id").collect()] == [True, False]
    assert quality.judge_documents(docs.limit(0), labels).count() == 0

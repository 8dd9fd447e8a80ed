import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from playerlytics.llm import search as s

LOWER = {k: k + 32 for k in range(65, 91)}


def terms(text):
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(docs, items, k=10):
    """Every document scored for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    full, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        found = []
        for doc_id, c in counts:
            m = 100 - 75 + (75 * c.total() * full) // total
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * full + 2) / (2 * holders[t] + 1)))
                score += weight * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        found.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        rows += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(found[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("sent", [0, 1 << 18])
def test_same_documents_as_by_scoring_all(spark, monkeypatch, sent):
    monkeypatch.setattr(s, "QUERIES", 7)
    monkeypatch.setattr(s, "BLOCK", 50)
    monkeypatch.setattr(s, "SENT", sent)
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("ka", "Lo", "é", "9", "漢") for b in range(60)]
    pick = lambda n: " ".join(words[min(299, int(rng.expovariate(0.03)))] + rng.choice(["", ".", "-x", "\n"]) for _ in range(n))
    texts = [pick(rng.randrange(1, 150)) for _ in range(700)] + [None, "", "...", pick(30_000), "ka1 " * 5000]
    texts += [texts[0]] * 40
    docs = [*enumerate(texts), (None, texts[0]), (None, texts[3]), (5, texts[5]), (5, texts[5])]
    items = [(k, pick(rng.randrange(1, 40))) for k in range(15)] + [(90, texts[0]), (91, None), (92, "zz"), (None, "ka1"), (4, "ka2 ka2"), (4, "lo1")]
    rows = spark.createDataFrame([(*x, 0) for x in docs], "doc_id long, text string, key int").repartition(3)
    found = s.search(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items)


def test_bounds_are_never_too_low_and_exclude_most(spark):
    rng = random.Random(1)
    texts = [" ".join(f"w{int(rng.expovariate(0.01))}" for _ in range(100)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "key long, text string")
    queries = s.Queries([" ".join(texts[k].split()[:20]) for k in range(10)])
    queries.weigh(docs)
    seen, close = 0, 0
    for x in s.signature_blocks(docs).collect():
        keys, sizes = np.frombuffer(x.keys, "<i8"), np.frombuffer(x.sizes, "<i8")
        bound = queries.bounds(x.width, sizes, np.frombuffer(x.bits, np.uint8).reshape(x.width, -1))
        for at, k in enumerate(keys):
            exact = np.array(queries.score(texts[k], range(10)))
            assert (bound[:, at] >= exact).all()
            seen, close = seen + 10, close + (bound[:, at] <= 1.2 * exact).sum()
    assert seen == 4000 and close > 0.9 * seen


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b")], "item_id string, text string")
    assert [tuple(x) for x in s.search(docs, items).select("item_id", "rank", "doc_id").collect()] == [("x", 1, 1)]
    assert s.search(docs, items.limit(0)).count() == 0 and s.search(docs.limit(0), items).count() == 0
    assert s.search(docs.filter("text is null"), items).count() == 0

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerlytics.llm import mixing
from playerlytics.llm.common import materialize
from tests.llm.rows import ODD_TEXTS, frame, rng, sentences


def test_targets():
    assert mixing.share_targets([10, 10, 10], [3, 1, 2], 30, 2) == pytest.approx([15, 5, 10])
    assert mixing.share_targets([2, 10, 18], [3, 1, 2], 45, 2) == pytest.approx([4, 41 / 3, 82 / 3])
    assert mixing.share_targets([0, 10, 1], [3, 1, 2], 16.5, 2) == pytest.approx([0, 14.5, 2])
    assert mixing.share_targets([], [], 0, 2) == []


@pytest.mark.parametrize("slots", [[5, 0, 900], [0, 0], [1], [64, 64, 64, 3000]])
def test_shards_share_all_slots(slots):
    counts = mixing.shard_counts(slots, 16, 1)
    assert counts.sum(axis=0).tolist() == slots and counts.min() >= 0
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_permutation_has_every_number_once():
    for size in (1, 2, 3, 4, 5, 17, 1000):
        out = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9))
        assert sorted(out) == list(range(size))
    assert out.tolist() != mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 10)).tolist()


def documents(spark):
    r = rng(7)
    texts = ODD_TEXTS + [" ".join(sentences(r, r.randint(1, 30))) for _ in range(150)] + [" ".join(sentences(r, 1500))]
    sources = [[None, "b", "a", "￿", "\U0001f600", "c", "c", "c", "c"][i % 9] for i in range(len(texts))]
    return texts, sources, frame(spark, texts, sources=sources)


def plan(docs, **settings):
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    return mixing.mix_sources(materialize(mixing.measured(rows), "rows"), **settings)


def test_sources_reach_their_targets(spark):
    texts, sources, docs = documents(spark)
    rows = plan(docs, slice_rows=20, block_words=16).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for x in rows:
        assert x.size == len((texts[x.doc_id] or "").encode().split())
        assert x.taken <= 2 * x.size and x.taken == sum(p.words for p in x.parts or [])
        uses = Counter((p.turn, w) for p in x.parts or [] for w in range(p.first, p.first + p.words))
        assert all(n == 1 for n in uses.values()) and all(0 <= w < x.size for _, w in uses)
        sizes[x.source] += x.size
        taken[x.source] += x.taken
        target[x.source] = x.target
    order = sorted(sizes, key=lambda s: (s is None, s))
    assert [target[s] for s in order] == pytest.approx(mixing.share_targets([sizes[s] for s in order], [3, 1, 2, 3, 1, 2], 1.5 * sum(sizes.values()), 2))
    assert all(abs(taken[s] - target[s]) <= 16 for s in order) and {x.source_size for x in rows} == set(sizes.values())


def test_result_does_not_depend_on_partitions(spark):
    _, _, docs = documents(spark)
    a, b = (sorted((x.doc_id, x.taken) for x in plan(d).collect()) for d in (docs, docs.repartition(5, "n_chars", "doc_id")))
    assert a == b


def test_mixed_texts_hold_the_words_taken(spark):
    texts, _, docs = documents(spark)
    taken = {x.doc_id: x.taken for x in plan(docs).collect()}
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    words = defaultdict(int)
    for x in out.collect():
        assert Counter(x.text.split(" ")).keys() <= Counter((texts[x.doc_id] or "").split(" ")).keys() | {w for w in x.text.split(" ") if "\n" in w}
        assert x.n_chars == len(x.text) and x.kept == "x"
        words[x.doc_id] += len(x.text.encode().split())
    assert words == {k: n for k, n in taken.items() if n}


def test_empty_tables(spark):
    docs = frame(spark, ["a", None, ""])
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
    assert [x.taken for x in plan(docs.filter("doc_id > 0")).collect()] == [0, 0]

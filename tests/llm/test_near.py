import numpy as np
import pytest

from playerlytics.llm import shingles
from playerlytics.llm.components import connected_components
from playerlytics.llm.near import near_duplicates
from tests.llm.rows import ODD_TEXTS, frame, rng, sentences

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_runs(text, n):
    words = (text or "").translate(UPPER).encode().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(texts, n, percent):
    """Components by comparing every pair."""
    sets, root = [word_runs(t, n) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def edited(r, text, edits):
    words = text.split()
    for _ in range(edits):
        k = r.randrange(len(words))
        words[k : k + 1] = r.choice([[], [f"new{r.randrange(10**6)}"], [words[k], "twice"]])
    return " ".join(words)


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_components_match_comparing_every_pair(spark, n, percent):
    r = rng(11)
    texts = list(ODD_TEXTS)
    for size, copies in ((5, 60), (20, 30), (1, 20), (60, 25), (3, 40)):
        base = " ".join(sentences(r, size))
        texts += [edited(r, base, r.randint(0, size // 3 + 1)) for _ in range(copies)]
    passage = " ".join(sentences(r, 6))
    texts += [passage + " " + " ".join(sentences(r, r.randint(0, 3))) for _ in range(40)]
    texts += [" ".join(sentences(r, 10)) for _ in range(30)] + [" ".join(sentences(r, 2000)), passage.upper(), "\n".join(passage.split())]
    r.shuffle(texts)
    rows = near_duplicates(frame(spark, texts), n, percent).collect()
    want = expected(texts, n, percent)
    assert sorted((x.doc_id, x.n_shingles, x.component_id) for x in rows) == want
    assert all(x.first == (x.doc_id == x.component_id) for x in rows)
    assert 60 < len({c for *_, c in want}) < len(texts) - 80


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "one two three four five six seven"
    rows = near_duplicates(frame(spark, [text] * 3 + [None, "x"], [4, 4, None, None, None])).collect()
    assert sorted((x.doc_id or 0, x.n_shingles, x.component_id or 0) for x in rows) == [(0, 0, 0), (0, 1, 0), (0, 3, 4), (4, 3, 4), (4, 3, 4)]
    assert near_duplicates(frame(spark, ["a"]).limit(0)).count() == 0


def test_parity_bits_never_overstate_the_difference():
    r = np.random.default_rng(2)
    for _ in range(200):
        a, b = (np.unique(r.integers(0, 900, r.integers(1, 700), np.uint64)) for _ in range(2))
        bound = shingles.least_difference(shingles.parity_bits(a), shingles.parity_bits(b))
        assert bound <= len(np.setxor1d(a, b))


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    ring = [(200 + i, 200 + (i + 7) % 20) for i in range(20)]
    rows = connected_components(spark.createDataFrame(chain + star + ring + [(5, 5), (1, 0)], "a long, b long")).collect()
    assert sorted((x.node, x.component) for x in rows) == [(i, 0) for i in range(41)] + [(i, 100) for i in range(100, 160)] + [(i, 200) for i in range(200, 220)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

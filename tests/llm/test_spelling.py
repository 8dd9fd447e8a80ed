import random
import re
from collections import Counter

from playerlytics.llm.spelling import follow, prefix_and_pivots, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes a into b."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, ratio=5):
    lower = {k: k + 32 for k in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(own, key=lambda x: (-counts[x], x)) for w, own in near.items() if own}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def test_same_groups_as_by_comparing_all_words(spark):
    rng, texts = random.Random(7), []
    for _ in range(60):  # few letters, so that bigrams repeat within words and many words are near
        stem = "".join(rng.choices("abé", k=rng.randrange(6, 11)))
        for times in (150, 28, 5, 5, 6):
            texts += [f"{stem}, {stem.upper() if stem.isascii() else stem}!"] * (times // 2)
            at = rng.randrange(len(stem))
            stem = stem[:at] + rng.choice(["", "a", "b" + stem[at]]) + stem[at + 1 :]
    texts += [None, "", "short", "ÀÈÌÒÙÀ " * 9, "ÀÈÌÒÙà " * 7, "漢字漢字漢字 " * 9, "word" * 5000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = spelling_variants(docs).collect()
    assert len(found) > 100 and {tuple(x) for x in found} == expected(texts) and len(found) == len(expected(texts))


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("few words",)], "text string")
    assert spelling_variants(docs).count() == 0 and spelling_variants(docs.limit(0)).count() == 0


def test_pivots_are_the_rarest_two_bigrams_without_a_common_letter():
    rng = random.Random(2)
    for _ in range(500):
        word = "".join(rng.choices("abcd", k=rng.randrange(4, 10)))
        rank = {a + b: k for k, (a, b) in enumerate(rng.sample([(a, b) for a in "abcd" for b in "abcd"], 16))}
        ranks = [rank[word[i : i + 2]] for i in range(len(word) - 1)]
        prefix, (a, b) = prefix_and_pivots(word, rank)
        assert {ranks[i] for i in prefix} == {r for r in ranks if r <= sorted(ranks)[2]}
        pairs = [ranks[i] + ranks[k] for i in prefix for k in prefix if k >= i + 2]
        assert a in prefix and b in prefix and b >= a + 2 and ranks[a] + ranks[b] == min(pairs)


def test_long_chains_are_followed_to_their_end(spark):
    links = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(27)] + [("x", "w3")], "word string, form string")
    assert {x.root for x in follow(links).collect()} == {"w27"}

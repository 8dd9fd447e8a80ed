"""Small document tables for the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"


def frame(spark, texts, ids=None, langs=None, sources=None):
    """Documents with two extra columns whose names operators also use."""
    n = len(texts)
    ids = list(range(n)) if ids is None else ids
    rows = [
        (ids[i], texts[i], langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", None, "x", None)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(rng, n, words=400):
    """``n`` made-up sentences of 5 to 12 words each."""
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 7)))
    pool = [word() for _ in range(words)]
    return [" ".join(rng.choice(pool) for _ in range(rng.randint(5, 12))).capitalize() + "." for _ in range(n)]


ODD_TEXTS = [None, "", " ", "\n", "\n\n a \n", "a", "a b c", "É é ß x", "<|endoftext|> x", "\U0001f600 \U0001f600", "a b c"]


def rng(seed=0):
    return random.Random(seed)

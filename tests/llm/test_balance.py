import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from playerlytics.llm.balance import balance, balanced_corpus, balanced_sequences, word_encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode():
    with open(FILE, encoding="utf-8") as f:
        return word_encoder(f.read())


def test_ids_are_those_of_the_tokenizer(encode):
    signs = list("abTHE'sdrevlm  \t\n\x1c\x85\xa0.,!?-_<|>0²½ⅧéÀßİΣςẞ漢な🙂👍🏽é​\x00ǅ")
    signs += ["<|endoftext|>", "<|startoftext|>", "it's", "we'll", "HELLO", "ΟΔΟΣ", "the "]
    rng, own = random.Random(5), Tokenizer.from_file(FILE)
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randrange(30)))
        assert encode(text).tolist() == own.encode(text, add_special_tokens=False).ids, repr(text)


def check_places(pieces, capacity):
    """Pieces stand in their sequences without gaps; returns the length of each sequence."""
    ends = {}
    for sequence, offset, length in sorted(pieces):
        assert offset == ends.get(sequence, 0) and length > 0
        ends[sequence] = offset + length
    assert max(ends.values()) <= capacity
    return list(ends.values())


def test_every_token_has_one_place_and_no_sequence_needs_padding():
    rng = random.Random(3)
    for _ in range(200):
        sizes = [rng.choice([1, 2, 15, 16, 17, 40, rng.randrange(1, 30)]) for _ in range(rng.randrange(1, 40))]
        pieces = balance(sizes, capacity=16)
        for k, n in enumerate(sizes):
            own = sorted((start, length) for doc, start, length, *_ in pieces if doc == k)
            assert [x for start, length in own for x in range(start, start + length)] == list(range(n))
        lengths = check_places([(s, offset, length) for _, _, length, s, offset in pieces], 16)
        assert all(n & (n - 1) == 0 for n in lengths)


def test_costs_are_nearer_than_in_the_order_of_the_input():
    rng = random.Random(4)
    sizes = [min(1200, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(3000)]

    def spread(pieces):
        numbers, lengths = np.array(pieces).T[::-1]
        full = np.bincount(numbers, lengths) == 4096
        return np.bincount(numbers, lengths + lengths**2 / 1000)[full].std()

    balanced = [(n, s) for _, _, n, s, _ in balance(sizes, 4096, 1 / 1000)]
    plain, at = [], 0
    for n in sizes:
        while n:
            taken = min(n, 4096 - at % 4096)
            plain.append((taken, at // 4096))
            at, n = at + taken, n - taken
    assert spread(balanced) < 0.5 * spread(plain)


def test_rows_of_all_kinds_are_packed(spark, encode):
    long = "Some words, and 12 more! " * 4000
    rows = [(1, "a short text"), (2, None), (3, ""), (4, long), (None, "no id"), (None, None), (5, "twice"), (5, "twice")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, ids int")
    found = balanced_sequences(docs, FILE, capacity=64, block_tokens=5000).collect()
    check_places([(x.sequence_id, x.offset, x.length) for x in found], 64)
    texts = {}
    for x in sorted(found, key=lambda x: x.start):
        assert len(x.ids) == 4 * x.length
        texts.setdefault((x.doc_id, x.doc_tokens), []).append((x.start, np.frombuffer(x.ids, "<u4").tolist()))
    expected = [*encode(long).tolist(), 2]
    assert [i for _, ids in texts[4, len(expected)] for i in ids] == expected
    assert sum(x.length for x in found) == sum(len(encode(t)) + 1 for _, t in rows)
    assert [ids for _, ids in texts[5, len(encode("twice")) + 1]] == 2 * [[*encode("twice").tolist(), 2]]
    assert balanced_sequences(docs.limit(0), FILE).count() == 0


def test_the_packed_corpus_is_the_same_each_time(spark, sf_small):
    first, again = (balanced_corpus(spark, sf_small).toPandas().sort_values(["sequence_id", "offset"], ignore_index=True) for _ in range(2))
    assert first.equals(again)
    lengths = np.array(check_places(first[["sequence_id", "offset", "length"]].itertuples(index=False, name=None), 4096))
    assert (lengths & (lengths - 1) == 0).all() and (first.groupby("doc_id").length.sum() == first.groupby("doc_id").doc_tokens.first()).all()

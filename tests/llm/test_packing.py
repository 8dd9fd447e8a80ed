import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playerlytics.llm import packing
from playerlytics.llm.common import materialize
from tests.llm.rows import ODD_TEXTS, frame, rng, sentences


@pytest.fixture(scope="module")
def tokenizer():
    path = packing.default_tokenizer()
    return Tokenizer.from_file(path), packing.fast_encoding(open(path, encoding="utf-8").read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "'s", "é", "1", ".", "!", " ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", chr(0x3000), chr(0x2028), chr(0x1F600), "<|endoftext|>", "don't"])).map("".join))
def test_fast_encoding_has_the_ids_of_the_tokenizer(tokenizer, text):
    plain, fast = tokenizer
    assert np.frombuffer(packing.encode(fast, text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["x" * 300_000, " " * 300_000, "\n" * 99_999 + "a", "#-" * 100_000, "word " * 100_000])
def test_long_texts_without_breaks(tokenizer, text):
    plain, fast = tokenizer
    assert np.frombuffer(packing.encode(fast, text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_best_pattern_is_the_most_valuable():
    r = np.random.default_rng(1)
    for _ in range(20):
        values = np.where(r.random(13) < 0.5, r.random(13), 0)
        values[0] = 0

        def best(room):
            return max([values[n] + best(room - n) for n in range(1, room + 1) if values[n]], default=0.0)

        pattern = packing.best_pattern(values)
        assert sum(n * c for n, c in pattern.items()) <= 12
        assert sum(values[n] * c for n, c in pattern.items()) == pytest.approx(best(12))


@pytest.mark.parametrize("seed", range(4))
def test_every_piece_is_packed_once_and_tightly(seed):
    r = np.random.default_rng(seed)
    lengths = np.clip(r.gamma(2, 30, 3000).astype(int) + 1, 1, 128)
    counts = np.bincount(lengths, minlength=129)
    packed = packing.pack_lengths(counts)
    used = sum(c * np.bincount(p, minlength=129) for p, c in packed)
    assert (used == counts).all() and all(sum(p) <= 128 for p, _ in packed)
    assert sum(c for _, c in packed) <= 1.01 * sum(packing.best_fit(counts).values())
    assert packing.pack_lengths(np.zeros(9, int)) == []


def test_documents_come_back_from_their_sequences(spark):
    r = rng(6)
    texts = ODD_TEXTS + [" ".join(sentences(r, r.randint(1, 60))) for _ in range(80)] + [" ".join(sentences(r, 2000))]
    path, size = packing.default_tokenizer(), 256
    pieces = materialize(packing.cut_documents(frame(spark, texts), path, size), "pieces")
    rows = packing.place_pieces(pieces, size, slice_rows=7).collect()
    plain = Tokenizer.from_file(path)
    ids, filled = defaultdict(list), defaultdict(list)
    for x in sorted(rows, key=lambda x: (x.doc_id, x.piece)):
        assert x.start == len(ids[x.doc_id]) and len(x.ids) == 4 * x.length
        assert x.length == size or x.piece == 0
        ids[x.doc_id] += np.frombuffer(x.ids, "<u4").tolist()
        filled[x.sequence_id].append((x.offset, x.length))
    assert ids == {i: plain.encode(t or "", add_special_tokens=False).ids + [packing.END] for i, t in enumerate(texts)}
    for places in filled.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= size
    assert len(filled) <= 1.05 * sum(len(x) for x in ids.values()) / size + 1


def test_empty_table_and_repeated_rows(spark):
    path = packing.default_tokenizer()
    none = materialize(packing.cut_documents(frame(spark, ["a"]).limit(0), path), "pieces")
    assert packing.place_pieces(none).count() == 0
    rows = packing.place_pieces(materialize(packing.cut_documents(frame(spark, ["a"] * 3, [1, 1, None]), path), "pieces")).collect()
    assert sorted(x.offset for x in rows) == [0, 2, 4] and len({x.sequence_id for x in rows}) == 1
    assert zlib.crc32(rows[0].ids) == zlib.crc32(np.array([64, 2], "<u4").tobytes())


def test_pieces_are_not_moved_to_be_placed(spark, capsys):
    pieces = packing.cut_documents(frame(spark, ["a b c", "d e", "f"] * 20).repartition(5), packing.default_tokenizer())
    placed = packing.place_pieces(pieces, slice_rows=3)
    placed.explain("formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any("ids" in columns for columns in moved)
    places = sorted((x.sequence_id, x.offset, x.length) for x in placed.collect())
    assert len(places) == 60 and all(b[1] == a[1] + a[2] or (b[1] == 0 and b[0] > a[0]) for a, b in zip(places, places[1:]))

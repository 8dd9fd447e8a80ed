import hashlib
from collections import defaultdict

import pytest

from playerlytics.llm.exact import exact_duplicates
from tests.llm.rows import ODD_TEXTS, frame, rng, sentences


@pytest.mark.parametrize("id_bits", [64, 3])
def test_groups_are_those_of_equal_texts(spark, id_bits):
    """With identifiers of three bits most of them stand for several chunks."""
    r = rng(4)
    long = " ".join(sentences(r, 900))
    texts = ODD_TEXTS + [" ".join(sentences(r, 3)) for _ in range(20)] * 2 + [long, long[:-1] + "!", long, "x" * 30_000, "x" * 30_001]
    ids = [*range(len(texts) - 2), None, 3]
    groups = defaultdict(list)
    for k, t in zip(ids, texts):
        groups[t or ""].append(k)
    rows = exact_duplicates(frame(spark, texts, ids), id_bits).collect()
    assert len(rows) == len(texts)
    by_digest = defaultdict(list)
    for x in rows:
        by_digest[x.text_sha256].append(x)
    assert len(by_digest) == len(groups)
    for text, own in groups.items():
        found = by_digest[hashlib.sha256(text.encode()).hexdigest()]
        keep = max((k for k in own if k is not None), default=None)
        assert {(x.keep_id, x.group_size) for x in found} == {(keep, len(own))}
        assert [x.doc_id for x in found if x.kept] == [keep]


def test_repeated_row_stays_once(spark):
    rows = exact_duplicates(frame(spark, ["a", "a", "a"], [7, 7, 1])).collect()
    assert sorted((x.doc_id, x.kept) for x in rows) == [(1, False), (7, False), (7, True)]
    assert exact_duplicates(frame(spark, ["a"]).limit(0)).count() == 0

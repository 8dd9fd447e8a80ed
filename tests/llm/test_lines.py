import re
from collections import defaultdict

import pytest

from playerlytics.llm.lines import LineRuns, drop_common_lines
from tests.llm.rows import ODD_TEXTS, frame, rng, sentences

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate(UPPER)


def expected(docs):
    held = defaultdict(set)
    for k, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(k)
    rank = lambda k: -1 if k is None else k
    drop = lambda k, line: len(held[key(line)]) >= 3 and k != max(held[key(line)], key=rank)
    out = []
    for k, text in docs:
        lines = (text or "").split("\n")
        left = [x for x in lines if not drop(k, x)]
        out.append((rank(k), "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out)


def test_common_lines_stay_in_the_last_document_only(spark):
    r = rng(5)
    pool = sentences(r, 40) + ["  " + x.upper() + "\t" for x in sentences(r, 4)] + ["É" + "b" * 18, "É" + "b" * 19, ""]
    texts = ["\n".join(r.choices(pool, k=r.randint(1, 9))) for _ in range(60)] + ODD_TEXTS + ["\n".join(pool * 300)]
    ids = [None, *range(5, 4 + len(texts))]
    out = drop_common_lines(frame(spark, texts, ids))
    assert out.columns[:7] == ["doc_id", "text", "lang", "source", "n_chars", "kept", "size"]
    got = sorted((-1 if x.doc_id is None else x.doc_id, x.text, x.n_lines, x.n_dropped) for x in out.collect())
    assert got == expected(list(zip(ids, texts)))


def test_repeated_rows_and_empty_table(spark):
    line = "the same line in every document"
    out = drop_common_lines(frame(spark, [line] * 4, [1, 1, 2, 3])).collect()
    assert sorted((x.doc_id, x.text) for x in out) == [(1, ""), (1, ""), (2, ""), (3, line)]
    assert drop_common_lines(frame(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("fanout", [2, 3])
def test_runs_are_merged_by_level(spark, fanout):
    runs = LineRuns(spark, min_docs=2, fanout=fanout)
    for b in range(6):
        runs.add(spark.createDataFrame([(1, 1, 100 - b), (b, 2, 100 - b), (9, 9, 50)][: 3 if b else 2], "k1 long, k2 long, doc_id long"))
    assert all(len(level) < fanout for level in runs.levels)
    assert {tuple(x) for x in runs.common().collect()} == {(1, 1, 100), (9, 9, 50)}


def test_ids_of_any_size_and_columns_of_any_name(spark):
    line = "This line stands in all of the documents."
    ids = [-(2**63), -5, 7, 2**63 - 1]
    rows = [(i, f"{line}\nown {i}", "x", "y", "z") for i in ids]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "drop", "a.b", "given"])
    found = {x[0]: x for x in drop_common_lines(docs).collect()}
    assert {i: x.text for i, x in found.items()} == {i: f"own {i}" for i in ids[:3]} | {ids[3]: rows[3][1]}
    assert all(tuple(x)[2:5] == ("x", "y", "z") for x in found.values())

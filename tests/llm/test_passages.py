import re

import numpy as np

from playerlytics.llm import passages
from tests.llm.rows import ODD_TEXTS, frame, rng, sentences


def expected(docs, unit_words, passage_words):
    """The same rule, by comparing the words of all units and of all windows directly."""
    seen, windows, out = set(), set(), {}
    for doc_id, text in docs:
        text = text or ""
        cuts = [m.span() for m in passages._BREAK.finditer(text)] + [(len(text), len(text))]
        units, at = [], 0
        for a, b in cuts:
            if text[at:a].split():
                units.append((at, a))
            at = b
        run, spans = [], []
        for k, (a, b) in enumerate(units):
            covered = []
            for c, d in units[k:]:
                covered += text[c:d].lower().split()
                if len(covered) >= unit_words:
                    break
            if tuple(covered) in seen:
                run.append((a, b))
            if run and (tuple(covered) not in seen or k == len(units) - 1):
                if sum(len(text[c:d].split()) for c, d in run) >= passage_words:
                    spans.append((run[0][0], run[-1][1]))
                run = []
            seen.add(tuple(covered))
        words = [(m.start(), m.end(), m[0].lower()) for m in re.finditer(r"\S+", text)]
        for k in range(len(words) - passage_words + 1):
            own = words[k : k + passage_words]
            if (window := tuple(w for _, _, w in own)) in windows:
                spans.append((own[0][0], own[-1][1]))
            windows.add(window)
        gone = np.zeros(2 * len(text) + 3, bool)  # odd places lie between characters
        for a, b in spans:
            gone[2 * a + 1 : 2 * b + 2] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]) // 2
        out[doc_id] = [(int(a), int(b)) for a, b in edges.reshape(-1, 2)]
    return out


def test_passages_stay_in_the_first_document(spark):
    r = rng(9)
    shared = [" ".join(sentences(r, 10)) for _ in range(6)]
    texts = ODD_TEXTS + shared[:1]
    for _ in range(80):
        own = sentences(r, r.randint(2, 9))
        own.insert(r.randint(0, len(own)), r.choice(["and so ", "", "\n"]) + r.choice(shared).replace(" ", r.choice([" ", "  "])))
        texts.append(" ".join(own))
    texts += [" ".join(sentences(r, 3000)) + shared[0]]
    want = expected(enumerate(texts), 8, 30)
    out = passages.drop_repeated_passages(frame(spark, texts))
    assert out.columns == [*frame(spark, ["a"]).columns, "removed"]
    rows = {x.doc_id: x for x in out.collect()}
    for k, text in enumerate(texts):
        spans = [(s.start, s.end) for s in rows[k].removed]
        assert spans == want[k], k
        left = text or ""
        for a, b in reversed(spans):
            left = left[:a] + left[b:]
        assert rows[k].text == left
    assert sum(bool(x.removed) for x in rows.values()) > 70


def test_passages_that_begin_and_end_inside_sentences(spark):
    """The same made-up words without any sentence, and as parts of longer sentences."""
    r = rng(22)
    words = [" ".join(sentences(r, 20)).lower().replace(".", "").split() for _ in range(5)]
    shared, own = " ".join(words[0][:55]), [" ".join(w[:20]) for w in words[1:]]
    texts = [f"{own[0]} {shared} {own[1]}", f"{own[2]} {shared} {own[3]}", " ".join(words[0][:29]), " ".join(words[0][20:50])]
    rows = {x.doc_id: x for x in passages.drop_repeated_passages(frame(spark, texts)).collect()}
    assert [rows[k].text for k in range(4)] == [texts[0], f"{own[2]}  {own[3]}", texts[2], ""]


def test_repeated_rows_missing_ids_and_empty_table(spark):
    passage = " ".join(sentences(rng(10), 8))
    out = passages.drop_repeated_passages(frame(spark, [passage] * 4, [2, None, 1, 1])).collect()
    assert sorted((x.doc_id or 0, x.text) for x in out) == [(0, passage), (1, ""), (1, ""), (2, "")]
    assert passages.drop_repeated_passages(frame(spark, ["a"]).limit(0)).count() == 0


def test_the_result_reads_written_steps(spark):
    """Otherwise the shuffle files of all steps lie on the disks together."""
    docs = spark.createDataFrame([(1, "one text"), (2, "another text")], "doc_id long, text string")
    plan = passages.drop_repeated_passages(docs)._jdf.queryExecution().toString()
    assert "MapInPandas" not in plan and plan.count("first-windows") and plan.count("repeated-units")


def test_digests_of_runs_tell_order_and_words_apart():
    r = np.random.default_rng(3)
    words = r.choice(r.integers(0, 1 << 63, 3), 400).astype(np.uint64)
    for size in (1, 2, 3, 7, 30, 400, 401):
        runs = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
        digests = passages.run_digests(words, size).tolist()
        assert len(digests) == len(runs) and len(set(zip(runs, digests))) == len(set(runs)) == len(set(digests))


def test_units_are_found_without_their_digests():
    for text in [*ODD_TEXTS, "One unit. Another one\nand a third"]:
        assert passages.split_units(text)[0] == passages.text_units(text)[0]
        assert passages.split_units(text)[1] == (text or "").lower().split()

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from playerlytics.llm.packing import default_tokenizer
from tests.llm.rows import ODD_TEXTS, frame, rng, sentences


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    r = rng(13)
    clean = [" ".join(sentences(r, 12)) for _ in range(60)]
    line = "This line stands at the end of many documents."
    lined = [" ".join(sentences(r, 12)) + "\n" + line for _ in range(5)]
    copies = [clean[0] + " more"] * 4
    texts = clean + lined + copies + ODD_TEXTS
    docs = frame(spark, texts, ids=[*range(len(texts) - 1), None])
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left.append(docs.collect())
    quality, lines, near, mixed, packed = left
    assert {x.doc_id for x in quality} == set(range(69))
    assert [x.doc_id for x in lines if line in x.text] == [64] and len(lines) == 69
    # Three of the copies lost their only line before, to the fourth.
    assert {x.doc_id for x in near if x.text} == set(range(65)) and near[0].kept == "x"
    assert all(len(x.text) == x.n_chars for x in near)
    assert 1.4 < sum(len(x.text.split()) for x in mixed) / sum(len(x.text.split()) for x in near) < 1.6
    plain = Tokenizer.from_file(default_tokenizer())
    tokens = sum(len(plain.encode(x.text, add_special_tokens=False).ids) + 1 for x in mixed)
    assert sum(len(np.frombuffer(x.ids, "<u4")) for x in packed) == tokens


def test_stages_accept_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, ["a"]).limit(0), str(tmp_path)).count() == 0

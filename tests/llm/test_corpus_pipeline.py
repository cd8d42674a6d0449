"""The pipeline from raw documents to training sequences, on a few made-up ones."""

import corpus_pipeline
from pingflow.llm import tokens


def test_stages_on_made_up_documents(spark, tmp_path):
    prose = lambda k: "\n".join(f"The {k} report number {i} says that river {i * k} rose over the old bridge near town {i + k}." for i in range(12))
    junk = lambda k: "\n".join(["click here !!! $$$ ### win", f"%% {k} %% buy >>> now <<<"] * 8)
    passage = "a benchmark asks which of these twelve words in a row were copied from it"
    docs = [(i, prose(i)) for i in range(1, 40)] + [(100 + i, junk(i)) for i in range(40)]
    docs += [(200, prose(3)), (201, f"{prose(50)}\n{passage}"), (202, f"{prose(51)}\npassword = made1up2for3test"), (203, None), (None, prose(52))]
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 100), 0) for i, _ in docs if i], "doc_id long, quality int, toxic int").where("doc_id < 200").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    held = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        for doc, n in zip(r.doc_ids, r.lengths):
            held[doc] = held.get(doc, 0) + n
    assert set(held) == {*range(1, 40), 202, None}  # no junk, no copy, no benchmark passage
    count = lambda text: len(tokens.encode(tokens.default_vocabulary(), text))
    assert held[7] == count(prose(7)) and held[202] == count(f"{prose(51)}\n[secret]")

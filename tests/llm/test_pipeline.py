"""All stages in turn over small tables made up for the test."""

import random

import corpus_pipeline
from shelfwatch.llm.packing import IdEncoder
from shelfwatch.llm.queries import tokenizer_file

from .test_toxicity import texts


PASSAGE = "the nine quick marmots quietly borrowed forty copper kettles before dawn yesterday"


def _write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, i % 2) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_does_its_part(spark, tmp_path, monkeypatch):
    draw = random.Random(3)
    own = [" ".join(f"w{draw.randrange(5000)}" for _ in range(60)) for _ in range(6)]
    special = {
        400: own[0], 401: own[0] + " more", 402: own[1], 403: None, 404: "",
        405: f"{own[2]} {PASSAGE} {own[3]}", 407: f"{own[4]} password = hunter2hunter2 {own[5]}",
    }
    _write(spark, tmp_path, [(i, t, "en", "s", 1) for i, (t, _) in enumerate(texts(300))] + [(i, t, None, None, None) for i, t in special.items()])
    kept = {}
    stages = corpus_pipeline.STAGES

    def seen(name, stage):
        def run(spark, docs, folder):
            kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
            return stage(spark, docs, folder)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [seen(*s) for s in stages])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    clean = kept["near copies"]
    assert {400, 401, 402, 403, 404, 405, 407} <= set(clean) and len([i for i in clean if i < 300 and i % 2]) <= 5
    assert set(kept["near copies"]) - set(kept["benchmark decontamination"]) == {401}
    assert "marmots" in kept["benchmark decontamination"][405] and "marmots" not in kept["secret scan"][405]
    assert "hunter2" in kept["secret scan"][407] and "hunter2" not in kept["packing"][407]
    assert kept["packing"][402] == own[1] and len(kept["packing"]) == len(clean) - 1
    encode = IdEncoder(tokenizer_file("byte_bpe_50k.json", None)).encode
    assert sum(r.length for r in packed) == sum(len(ids) // 4 + 1 for ids in encode(list(kept["packing"].values())))


def test_empty_corpus(spark, tmp_path):
    _write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

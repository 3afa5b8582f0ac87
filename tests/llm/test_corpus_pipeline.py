"""The whole pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_its_documents_and_no_others(spark, scratch):
    rng = random.Random(5)
    texts = {i: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for i in range(120)}
    for i in range(0, 40, 2):
        texts[i] += " grumblehead"
    item = " ".join(f"question{i}" for i in range(30))
    texts |= {
        200: texts[101].replace(" ", "\n"),
        201: texts[102] + " more",
        202: f"{texts[119][:50]} {item}",
        203: f"{texts[118][:90]} grumblehead",
        204: None,
        205: "",
    }
    path = str(scratch)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, lang string, id int")
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 40 and i % 2 == 0)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    got = {r.doc_id: list(r.ids) for r in corpus_pipeline.run(spark, path).collect()}
    clean = {i for i in range(120) if i >= 40 or i % 2}
    one_of = [{101, 200}, {102, 201}, {204, 205}]
    assert all(len(pair & set(got)) == 1 for pair in one_of)
    rest = set().union(*one_of)
    assert set(got) - rest == clean - rest
    assert all(got[i] for i in clean - rest)

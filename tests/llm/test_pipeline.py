"""The whole chain on made-up documents, one for each decision that a stage takes."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_decides(spark, scratch):
    rng = random.Random(9)

    def prose(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    item, copied = prose(30), prose(200)
    texts = {
        1: prose(120),  # stays as it is
        2: "too short",
        3: "again and " * 100,
        4: copied,
        5: copied + " end",
        6: f"{prose(100)} {item} {prose(100)}",
        7: f"{prose(80)}. Write to someone@example.com now. {prose(20)}",  # an invented address
        8: None,
    }
    rows = [(i, text, "en", "a.example.com", len(text or "")) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, docs = {}, spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns
        after.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality rules"]) == {1, 4, 5, 6, 7}
    assert set(kept["near duplicates"]) == {1, 4, 6, 7}
    assert item not in kept["benchmark decontamination"][6] and set(kept["benchmark decontamination"]) == {1, 4, 6, 7}
    assert "Write to <email> now." in kept["personal data"][7]
    assert kept["personal data"][1] == texts[1] and kept["personal data"][4] == texts[4]

    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} == {1, 4, 6, 7}
    assert len({p.sequence_id for p in pieces}) == -(-sum(p.length for p in pieces) // 2048)

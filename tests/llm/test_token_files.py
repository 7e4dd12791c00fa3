"""Token files give back every document's ids, all at once and one at a time."""

from __future__ import annotations

import numpy as np

from creasekit.llm import token_files
from creasekit.llm.tokens import default_tokenizer, load_encoder


def written_and_read(spark, docs, folder):
    token_files.write_token_files(docs, folder)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    return [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]


def expected(docs):
    encode, start, out = load_encoder(default_tokenizer()), 0, []
    for d in sorted(docs.collect(), key=lambda d: (d.doc_id is not None, d.doc_id)):
        ids = [*encode(d.text or ""), 0]
        out.append((d.doc_id, start, len(ids), ids))
        start += len(ids)
    return out


def test_odd_documents_come_back(spark, odd_documents, scratch):
    docs = odd_documents.union(spark.createDataFrame([(None, "no id", "s", "x")], odd_documents.schema))
    found = written_and_read(spark, docs.repartition(5), f"{scratch}/odd")
    assert found == expected(docs)


def test_short_documents_share_a_dictionary_and_can_be_read_alone(spark, scratch):
    docs = spark.range(3000).selectExpr(
        "id * 7 as doc_id", "concat('Dear customer ', id, ', thank you for your order of ', id % 13, ' lamps.') as text")
    folder = f"{scratch}/short"
    assert written_and_read(spark, docs, folder) == expected(docs)
    listed = spark.read.parquet(f"{folder}/files").where("7 * 1234 between first_doc and last_doc").collect()
    assert len(listed) == 1
    source = token_files.TokenFile(folder, listed[0].file)
    encode = load_encoder(default_tokenizer())
    assert [i.tolist() for i in source.find(7 * 1234)] == [[*encode("Dear customer 1234, thank you for your order of 12 lamps."), 0]]
    assert source.find(5) == []
    files = spark.read.parquet(f"{folder}/files").collect()
    # Alone, texts as short as these would take more than their two bytes an id.
    assert sum(f.n_bytes for f in files) < 1.3 * sum(f.n_tokens for f in files)


def test_an_empty_table_gives_a_folder_without_documents(spark, odd_documents, scratch):
    assert written_and_read(spark, odd_documents.where("false"), f"{scratch}/none") == []

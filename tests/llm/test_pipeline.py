"""All stages of the corpus pipeline on a small made-up corpus with null, empty and repeated texts."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from loanlens.llm.mixing import mix_documents
from loanlens.llm.personal_data import mask_personal_data
from tests.llm.rows import ODD, documents, sentence


def test_every_stage_takes_effect(spark, tmp_path):
    item = sentence(900, 30)
    clean = [sentence(i, 60) for i in range(40)]
    # "vile" and "scum" stand for the words of toxic texts.
    toxic = [f"{sentence(100 + i, 30)} vile scum vile scum {sentence(200 + i, 20)}" for i in range(40)]
    leak = f"{sentence(300, 40)} {item} {sentence(301, 40)}"
    private = f"{sentence(302, 40)} ann@example.org {sentence(303, 5)}"
    texts = [*clean, *toxic, *ODD, clean[0], leak, private]
    documents(spark, texts).drop("key", "size").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item), (1, None), (2, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i >= 40)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in rows}
    copy, leaked = len(texts) - 3, len(texts) - 2
    assert not ids & set(range(40, 80)) and leaked not in ids
    assert len(ids & {0, copy}) <= 1 and len(ids & set(range(1, 40))) >= 20
    assert all("ann@example.org" not in r["text"] for r in rows)
    assert all(r["text"] == " ".join(texts[r["doc_id"]].split()[: r["taken"]]) for r in rows if r["doc_id"] < 40)


def test_columns_named_like_inner_ones_stay(spark):
    table = documents(spark, ["write to ann@example.org", "", None, "two words"])
    for name in ("_email", "base_spans", "document", "a.b"):
        table = table.withColumn(name, table["doc_id"] + 7)
    masked = mask_personal_data(table)
    assert masked.columns == table.columns
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == ["write to <EMAIL>", "", None, "two words"]
    assert all(r["_email"] == r["base_spans"] == r["document"] == r["a.b"] == r["doc_id"] + 7 for r in masked.collect())

    mixed = mix_documents(table, share=2, repeats=2)
    assert mixed.columns == [*table.columns, "pass", "taken"]
    rows = mixed.collect()
    assert Counter(r["doc_id"] for r in rows) == {0: 2, 3: 2} and all(r["size"] == 1 and r["a.b"] == r["doc_id"] + 7 for r in rows)
    assert mix_documents(table.limit(0)).count() == 0

"""Tables that are written on the way."""

from __future__ import annotations

import pyarrow as pa

from loanlens.llm import near_duplicates
from loanlens.llm.stored import BATCH_KEY, TEXTS, batches_of, stored
from tests.llm.rows import documents, sentence


def test_python_gets_few_rows_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    before = spark.conf.get(BATCH_KEY)
    with batches_of(spark, 40):
        found = stored(spark.range(0, 1000, 1, 2).mapInArrow(sizes, "n bigint"), "sizes")
        with batches_of(spark, 100):
            assert spark.conf.get(BATCH_KEY) == "40"
    assert spark.conf.get(BATCH_KEY) == before
    counts = [r["n"] for r in found.collect()]
    assert max(counts) == 40 and sum(counts) == 1000


def test_near_duplicates_pass_few_texts_at_once(spark, monkeypatch):
    limits = {}

    def seen(df, name):
        limits.setdefault(name, set()).add(int(spark.conf.get(BATCH_KEY)))
        return stored(df, name)

    monkeypatch.setattr(near_duplicates, "stored", seen)
    near_duplicates.near_duplicates(documents(spark, [sentence(i % 5, 40) + " end" * (i % 2) for i in range(20)])).collect()
    assert limits["signatures"] == limits["links"] == {TEXTS}

"""The whole way from raw documents to tokens, with altered copies made up for the test."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from logis.sources.tables import read_table

COPY, LEAK, EMPTY = 10**6, 10**6 + 10, 10**6 + 20


def test_copies_leaks_and_empty_texts_go_and_clean_documents_stay(spark, small_dir):
    docs, labels, benchmark = (read_table(spark, small_dir, t) for t in ("documents", "labels", "benchmark"))
    good = [r for r in docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id").orderBy("doc_id").select(docs.columns).collect()
            if len(r.text.split()) > 80]
    item = max((r.text for r in benchmark.collect()), key=len)
    first, second = good[0], good[-1]
    cut = second.text.index(" ", len(second.text) // 2)
    planted = [first.asDict() | {"doc_id": COPY + i} for i in range(3)] + [
        second.asDict() | {"doc_id": LEAK, "text": second.text[:cut] + " " + item + second.text[cut:]},
        second.asDict() | {"doc_id": EMPTY, "text": None}, second.asDict() | {"doc_id": EMPTY + 1, "text": ""}]
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs.unionByName(spark.createDataFrame(planted, docs.schema)).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")

    result = corpus_pipeline.run(spark, folder)
    kept = [r.doc_id for r in result.collect()]
    assert len(kept) == len(set(kept)) and not {LEAK, EMPTY, EMPTY + 1} & set(kept)
    copies = {r.doc_id for r in docs.where(F.col("text") == first.text).collect()} | {COPY, COPY + 1, COPY + 2}
    assert len(copies & set(kept)) == 1
    assert result.where("size(token_ids) = 0 or decoded = ''").isEmpty()
    assert len({r.doc_id for r in good} & set(kept)) > len(good) / 2

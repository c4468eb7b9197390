"""The corpus pipeline from raw documents to sequences, on odd and repeated texts."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from llm.conftest import ODD_TEXTS


def test_pipeline_keeps_clean_documents_and_one_of_each_copy(documents, prose, scratch):
    a, b = prose(1, 300), prose(2, 300)
    # The credential is made up for the test.
    texts = [*ODD_TEXTS, a, a, f"{a} end", b, f"{prose(3, 80)} {b[:600]} {prose(4, 80)}", f"{prose(5, 60)} password = hunter2222 {prose(6, 60)}"]
    docs = documents(texts).withColumns({c: F.lit(1) for c in ("secrets", "_blob", "row", "id", "spans", "piece")})
    folder = os.path.join(scratch, "pipeline-input")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark, first, seen = docs.sparkSession, len(ODD_TEXTS), []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialise(stage(spark, docs, folder), name.replace(" ", "-"))
        seen.append({r.doc_id: r for r in docs.collect()})
        if name != "training sequences":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "secrets", "_blob", "row", "id", "spans", "piece"]
    known, single, new, clean, packed = seen
    assert not {0, 1, 2} & set(known) and set(range(first, first + 6)) <= set(known)
    assert {first, first + 3, first + 4, first + 5} <= set(single) and not {first + 1, first + 2} & set(single)
    assert b[100:500] not in new[first + 4].text and new[first].text == a
    assert "hunter2222" not in clean[first + 5].text and clean[first].text == a
    assert set(packed) == set(clean)


def test_pipeline_of_no_documents(documents, scratch):
    folder = os.path.join(scratch, "pipeline-nothing")
    documents([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(documents([]).sparkSession, folder).count() == 0


def test_every_stage_sends_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    docs = spark.range(0, 4_000, 1, 1).selectExpr("id AS doc_id", "repeat(sha2(cast(id AS string), 256), 50) AS text", "'en' AS lang")
    for name, stage in corpus_pipeline.STAGES:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        stage(spark, docs, "")
        assert max(r["size"] for r in docs.mapInArrow(sizes, "size long").collect()) < 5_000_000, name

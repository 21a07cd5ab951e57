"""The whole preparation of a corpus, from documents to training sequences."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from starloom.llm import packing
from starloom.llm.storage import stored


def test_each_stage_works_on_what_the_last_one_kept(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, [{r.doc_id for r in docs.select("doc_id").collect()}]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert kept[-1] and kept[-1] <= kept[-2]
    assert len(kept[-2]) < len(kept[0])

    sequences, packed = defaultdict(int), set()
    for r in corpus_pipeline.STAGES[-1][1](spark, docs, root).collect():
        assert len(r.ids) == r.length
        sequences[r.sequence_id] += r.length
        packed.add(r.doc_id)
    assert packed == kept[-1]
    assert max(sequences.values()) <= packing.LENGTH

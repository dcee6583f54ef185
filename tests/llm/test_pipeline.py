"""The corpus pipeline on the irregular tables: what each stage leaves is what its operator keeps."""

from __future__ import annotations

import corpus_pipeline
from epipulse.llm.frames import corpus_table


def test_pipeline_shards_clean_documents(spark, odd):
    docs = corpus_table(spark, odd, "documents")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = corpus_pipeline.run(spark, odd)
    assert got.columns == [*docs.columns, "shard_id"]
    rows = got.collect()
    kept = {r["doc_id"] for r in rows}
    assert len(texts) / 2 < len(kept) < len(texts) and {r["shard_id"] for r in rows} == set(range(40))
    assert all(r["text"] == texts[r["doc_id"]] and any(map(str.isalpha, r["text"])) for r in rows)
    assert len({texts[i] for i in kept}) == len(kept)
    size = [sum(len(r["text"].encode()) for r in rows if r["shard_id"] == s) for s in range(40)]
    assert max(size) < 3 * sum(size) / 40

"""The stages of the corpus pipeline on made-up documents."""

import os
import random

import pytest
from samples import words

corpus_pipeline = pytest.importorskip("corpus_pipeline")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_tokenizer
def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(8)
    good = [words(rng, 300) for _ in range(40)]
    leaked = words(rng, 30)
    texts = [" ".join(w) for w in good] + [" ".join(good[0] + ["more"]), " ".join(good[1]), " ".join(good[2]), "too short", None, " ".join(words(rng, 200) + leaked)]
    texts.append(" ".join(w.upper() + "$$$!!" for w in words(rng, 120)))
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)] + [(3, texts[3], "en", "b", len(texts[3]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # further columns, some with names that the stages use themselves
    more = ["body", "_key", "key", "score", "kept", "size", "target", "copies", "n_words", "others"]
    docs = docs.selectExpr("*", *(f"concat('{c}', doc_id) AS {c}" for c in more))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", " ".join(leaked))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        if name != "token_file":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *more]
            found = docs.collect()
            assert all(r[c] == f"{c}{r['doc_id']}" for r in found for c in more)
            kept.append(sorted(r["doc_id"] for r in found))
    assert kept[:3] == [[0, 1, 2, 3, 3, *range(4, 43), 45], [*range(40), 45], [*range(40)]]
    from ringlens.llm.token_files import read_tokens

    written = read_tokens(spark, f"{scratch}/token_file").collect()
    assert sorted(r["doc_id"] for r in written) == kept[3] and all(len(r["ids"]) == 4 * r["n_tokens"] for r in written)
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()

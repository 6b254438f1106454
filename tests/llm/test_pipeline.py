"""The pipeline on texts made up for the test: junk and copies go, the rest arrives."""

import random

import corpus_pipeline


def test_stages(spark, documents, tmp_dir):
    draws = random.Random(8)
    prose = [" ".join("".join(draws.choices("aeioustrn", k=draws.randrange(3, 8))) for _ in range(120)) for _ in range(200)]
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(prose)]
    rows += [(1000 + i, text.replace(" ", "*** "), "a") for i, text in enumerate(prose[:60])]  # junk
    rows += [(2000 + i, f"{text}\n", "b") for i, text in enumerate(prose[:20])]  # copies; the longer text stays
    rows += [(3000 + i, f"{text} ending", "b") for i, text in enumerate(prose[20:40])]  # near copies
    rows += [(None, prose[0], None), (4000, None, None), (4001, "", "a")]
    documents(*rows).write.parquet(f"{tmp_dir}/documents.parquet")
    labels = [(i, int(not 1000 <= i < 2000), 0) for i, *_ in rows if i is not None and i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, tmp_dir).cache()
        assert docs.columns == before, name
        kept.append({r.doc_id for r in docs.collect()})
    good, distinct, apart, mixed = kept
    assert not good & set(range(1000, 2000)) and good >= set(range(200)) | set(range(2000, 2020))
    assert distinct & set(range(20)) == set() and distinct >= set(range(20, 200)) | set(range(2000, 2020))
    assert apart >= set(range(20, 200)) and not apart & set(range(3000, 3020))
    assert mixed <= apart
    sequences = corpus_pipeline.run(spark, tmp_dir)
    assert {r.doc_id for r in sequences.select("doc_id").distinct().collect()} == mixed
    assert sequences.groupBy("sequence_id").agg({"doc_tokens": "count"}).count() > 10

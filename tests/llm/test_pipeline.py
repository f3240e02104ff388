from pyspark.sql import functions as F

import corpus_pipeline
from registrar.llm.near_copies import drop_near_copies
from registrar.llm.repeated_lines import drop_repeats
from registrar.llm.source_mix import mix_documents
from registrar.llm.word_languages import keep_languages
from tests.llm.samples import documents, words


def test_all_stages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001").collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(rows) > 50 and all(len(r.ids) == 4 * r.length for r in rows)


def test_odd_tables(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 0


def test_filters_keep_an_empty_table_and_clashing_columns(spark):
    docs = documents(spark, [" ".join(words(s, 50)) for s in range(6)], langs=["en", "de"] * 3, sources=["a", "b"] * 3)
    docs = docs.withColumns({c: F.lit("clash") for c in ("place", "mark", "tie", "matches", "repeats", "lang_pred", "sure", "node")})
    for stage in (keep_languages, drop_repeats, drop_near_copies, mix_documents):
        assert stage(spark, docs.limit(0), "").count() == 0
        rows = stage(spark, docs, "").collect()
        assert rows and {r.place for r in rows} == {"clash"}
        if stage is not mix_documents:  # the mix repeats some texts and cuts others
            assert {r.text for r in rows} == {r.text for r in docs.collect()}

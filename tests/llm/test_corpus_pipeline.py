"""The whole corpus pipeline over a small folder of made-up tables."""
import corpus_pipeline
from tests.llm.test_text_operators import prose


def _write(spark, folder, documents, items):
    spark.createDataFrame([(i, text, "en", "made up", len(text or "")) for i, text in documents.items()],
                          "doc_id bigint, text string, lang string, source string, n_chars int") \
        .repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_its_documents_and_texts_come_back(spark, out_dir):
    clean = {i: prose(500 + i, 80 + i) for i in range(20)}
    clean[20] = prose(900, 3000)
    item = prose(901, 60)
    dropped = {30: None, 31: "", 32: "12 ½ --",                            # no language
               33: clean[3].replace(" ", "\n"), 34: clean[4],              # exact duplicates
               35: clean[20] + " more", 36: clean[20].replace(".", "!"),   # near duplicates
               37: f"{prose(902, 50)} {item} {prose(903, 50)}"}            # a benchmark item
    _write(spark, out_dir, {**clean, **dropped}, [(1, item), (2, prose(904, 60)), (3, None), (4, "")])
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, out_dir).collect()}
    assert {i: r.text for i, r in got.items()} == clean
    assert all(r.token_ids for r in got.values())


def test_an_empty_corpus_gives_no_rows(spark, out_dir):
    _write(spark, out_dir, {}, [])
    assert corpus_pipeline.run(spark, out_dir).count() == 0

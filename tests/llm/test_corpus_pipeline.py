import os

import corpus_pipeline
from ordermill.llm.pieces import model_bytes, model_path
from ordermill.llm.sampled_pieces import decoded_text

# Texts made up for the test.
STORY = " ".join(f"word{i}" for i in range(200))
ROWS = [(1, STORY), (2, STORY + "\n"), (3, STORY + " end"), (4, "Another text."), (5, ""), (6, None), (7, "Another  text.")]


def test_stages_keep_one_of_each_group_and_all_columns(spark):
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in ROWS],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    unique = corpus_pipeline.drop_copies(spark, docs, "")
    assert unique.columns == docs.columns
    # Of texts that differ in white space the longest stays.
    assert sorted(r.doc_id for r in unique.collect()) == [2, 3, 5, 7]
    near = corpus_pipeline.drop_near_copies(spark, unique, "")
    assert near.columns == docs.columns and sorted(r.doc_id for r in near.collect()) == [2, 5, 7]
    mixed = corpus_pipeline.balance(spark, near, "")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {2, 5, 7}
    pieces = corpus_pipeline.encode(spark, near, "")
    texts = pieces.select("doc_id", decoded_text(pieces.pieces, model_bytes(model_path())).alias("text"))
    assert {r.doc_id: r.text for r in texts.collect()} == {2: STORY + "\n", 5: "", 7: "Another  text."}


def test_all_stages_run_one_after_another(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = corpus_pipeline.run(spark, folder)
    ids = [r.doc_id for r in found.select("doc_id").collect()]
    assert 0 < len(ids) < spark.read.parquet(f"{folder}/documents.parquet").count() and len(ids) == len(set(ids))
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "exact duplicates", "near duplicates", "mixing", "pieces"]

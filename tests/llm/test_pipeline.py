from collections import defaultdict

import numpy as np

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, rows, labels, lang="aa"):
    document_rows = [
        (doc_id, text, lang, None, text and len(text) or None) for doc_id, text in rows
    ]
    with_conflicting_columns(
        spark.createDataFrame(document_rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    # Synthetic prose, junk, numeric tables labelled as good, pages with footers and near duplicates.
    clean = {n: random_text(n, 60 + n) for n in range(60)}
    junk = {
        100 + n: random_text(100 + n, 80).upper().replace(" ", "!! ") for n in range(30)
    }
    numeric = {
        200 + n: " ".join(str(n * 131 + step) for step in range(50)) for n in range(12)
    }
    with_footer = {
        300 + n: f"{random_text(300 + n, 70)}\npage {n} of the site" for n in range(8)
    }
    duplicates = {400: clean[50], 401: apply_random_edits(clean[50], 1, 1) + " again"}
    texts = clean | junk | numeric | with_footer | duplicates
    labels = [(doc_id, int(doc_id not in junk)) for doc_id in texts if doc_id % 5]
    data_dir = write_tables(spark, tmp_path, texts.items(), labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results.append(docs.collect())
    after_quality, after_language, after_templates, after_dedup = (
        {r.doc_id: r.text for r in rows} for rows in results[:4]
    )

    without_footer = {
        doc_id: text.partition("\n")[0]
        for doc_id, text in with_footer.items()
        if doc_id > 300
    }
    assert after_quality == clean | numeric | with_footer | duplicates
    assert after_language == clean | with_footer | duplicates
    assert after_templates == after_language | without_footer
    assert after_dedup == clean | with_footer | without_footer
    assert all(
        row.n_chars == len(row.text) and row.score == "extra" for row in results[3]
    )
    packed = defaultdict(list)
    for piece in sorted(results[4], key=lambda piece: piece.start):
        packed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert packed == {
        doc_id: [*library_ids(text), 0] for doc_id, text in after_dedup.items()
    }


def test_edge_case_documents_pass_filters_without_training_labels(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, EDGE_CASE_DOCUMENTS, [], lang=None)
    )
    assert pieces_df.filter("start = 0").count() == len(set(EDGE_CASE_DOCUMENTS))


def test_drops_documents_without_letters_when_language_labels_exist(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, EDGE_CASE_DOCUMENTS, [(4, 1)])
    )
    doc_ids = [
        row.doc_id for row in pieces_df.filter("start = 0").orderBy("doc_id").collect()
    ]
    assert doc_ids == [None, -7, 4, 4, 2**62]


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()

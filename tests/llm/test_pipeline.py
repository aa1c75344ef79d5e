"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from gridorders.llm.documents import tokenizer_file
from tests.llm.corpora import (
    generate_edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
    collect_sorted_tuples,
)
from tests.llm.test_toxicity import generate_toxic_text


def run_pipeline(spark, input_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    return corpus_pipeline.run(spark, str(input_dir)).orderBy("piece").collect()


def test_pipeline_applies_all_stages(spark, chance, tmp_path):
    clean_rows = generate_edge_case_rows(chance, 300)
    original = generate_text(chance, 300)
    passage = generate_text(chance, 60)
    toxic_rows = [(i, generate_toxic_text(chance, 150)) for i in range(1000, 1060)]
    duplicate_rows = [
        (2000, original),
        (2001, original),
        (2002, replace_random_words(chance, original, 2)),
    ]
    unique_text = generate_text(chance, 100)
    overlapping_rows = [
        (3000, f"[{passage}]{generate_text(chance, 100)}"),
        (3001, f"({passage}){unique_text}"),
    ]
    labels = (
        [(i, 1) for i, _ in toxic_rows[::2]]
        + [(i, 0) for i, _ in clean_rows[::2]]
        + [(5, None)]
    )
    pieces = run_pipeline(
        spark,
        tmp_path,
        clean_rows + toxic_rows + duplicate_rows + overlapping_rows,
        labels,
    )

    assert {row.doc_id for row in pieces} == {i for i, _ in clean_rows} | {
        2000,
        3000,
        3001,
    }
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for doc_id, text in [
        (10, dict(clean_rows)[10]),
        duplicate_rows[0],
        overlapping_rows[0],
        (3001, f"(){unique_text}"),
    ]:
        ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(ids[:-1].tolist()) == text

    # New, unlabeled documents are classified using the training data in the input directory.
    unlabeled_df = documents(
        spark,
        [(7000, generate_toxic_text(chance, 150)), (7001, generate_text(chance, 150))],
    )
    assert collect_sorted_tuples(
        corpus_pipeline.drop_toxic(spark, unlabeled_df, str(tmp_path)), "doc_id"
    ) == [(7001,)]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []) == []

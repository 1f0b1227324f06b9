"""Tests for the corpus pipeline. All email addresses in the test data are fictitious."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import array, create_map, lit, struct

import corpus_pipeline
from nightmart.workspace import materialize
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tokenizer):
    passage = generate_text(500, 60)
    email = "someone.7@mail.example"
    clean_docs = {n: generate_text(100 + n, 200) for n in range(80)}
    dirty_docs = {
        100: generate_text(501, 200).replace(" ", "### "),
        101: clean_docs[1],
        102: replace_random_words(clean_docs[2], 1, 2),
        103: f"{generate_text(502, 200)} {passage}",
        104: f"{passage} {generate_text(503, 200)}",
        105: f"{generate_text(504, 100)} {email} {generate_text(505, 100)}",
    }
    source_df = documents(
        spark, [*clean_docs.items(), *dirty_docs.items(), *edge_case_rows()]
    )
    docs_df = with_conflicting_columns(
        source_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    expected_dtypes = docs_df.dtypes
    texts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == expected_dtypes and preserves_conflicting_columns(
            docs_df
        )
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        texts_by_stage.append(dict(sorted_rows(docs_df["doc_id", "text"])))
        assert clean_docs.items() <= texts_by_stage[-1].items()

    assert dirty_docs.keys() - texts_by_stage[0].keys() == {100}
    assert dirty_docs.keys() - texts_by_stage[1].keys() == {100, 101, 102}
    assert passage in texts_by_stage[2][103] and texts_by_stage[2][104] == dirty_docs[
        104
    ].removeprefix(passage)
    assert email in texts_by_stage[2][105] and email not in texts_by_stage[3][105]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").filter("doc_id = 105")
    ids = np.frombuffer(
        b"".join(
            id_bytes for _, id_bytes in sorted_rows(pieces_df["start", "token_ids"])
        ),
        "<u4",
    )
    assert ids.tolist() == tokenizer.encode(
        texts_by_stage[3][105], add_special_tokens=False
    ).ids + [2]


@pytest.mark.parametrize(
    "name, rows_lost",
    [
        ("quality_rules", 8),
        ("near_duplicates", 4),
        ("repeated_passages", 1),
        ("personal_data", 0),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, name, rows_lost
):
    extra_columns = {
        "n_chars": lit(None).cast("long"),
        "REMOVED_SPANS": create_map(lit("key"), array(lit(1.5))),
        "surrogates": lit("2024-03-10 01:59:59.999999").cast("timestamp"),
        "edits_": struct(lit(Decimal("1.004")).alias("text")),
    }
    rows = [
        (*row, None, None)
        for row in [*edge_case_rows(), (1, f"{generate_text(1, 60)} a.b@mail.example")]
    ]
    docs_df = materialize(
        with_conflicting_columns(documents(spark, rows)).withColumns(extra_columns)
    )
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs_df, ""))
    assert result_df.dtypes == docs_df.dtypes
    before_df, after_df = (
        df.drop("doc_id", "text", "n_chars") for df in (docs_df, result_df)
    )
    assert after_df.collect() == [before_df.first()] * (len(rows) - rows_lost)
    assert result_df.filter("n_chars != length(text)").isEmpty()


def test_empty_corpus_produces_no_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main(["--source", str(tmp_path), "--target", f"{tmp_path}/packed"])
    packed_df = spark.read.parquet(f"{tmp_path}/packed")
    assert "token_ids" in packed_df.columns and packed_df.isEmpty()

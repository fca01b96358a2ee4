"""Test that each pipeline stage removes exactly the documents it targets. Texts are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from smeltery.llm import verdicts
from smeltery.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents,
    replace_words,
    edge_case_rows,
    generate_text,
    table,
)
from tests.llm.test_selection import generate_toxic_text, generate_low_quality_text
from tests.support import assert_same_rows, collect_tuples

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(200)]
BAD_DOCS_BY_STAGE = {
    "quality": [
        *((doc_id, generate_low_quality_text(doc_id)) for doc_id in range(200, 240)),
        (240, None),
        (241, " "),
    ],
    "toxicity": [
        (doc_id, generate_toxic_text(doc_id, 120)) for doc_id in range(300, 360)
    ],
    "near_duplicates": [
        (400, CLEAN_DOCS[0][1]),
        (401, replace_words(CLEAN_DOCS[1][1], 1, seed=0)),
        CLEAN_DOCS[2],
    ],
    "decontamination": [
        (500, f"{generate_text(500, 100)} {generate_text('item', 20)}")
    ],
}


def write_source(spark, source_dir, rows):
    """Write the source tables as Parquet, with labels for three in four documents."""
    labels = [
        (n, int(not 200 <= n < 300), int(300 <= n < 400))
        for n, _ in rows
        if n and n % 4
    ]
    tables = {
        "documents": make_documents(spark, rows),
        "labels": table(spark, labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": table(
            spark, [(1, generate_text("item", 30))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{source_dir}/{name}.parquet")
    return str(source_dir)


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_filter_by_verdict_with_and_without_broadcast(
    as_if_large, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(verdicts, "MAX_BROADCAST_KEYS", broadcast_keys)
    rows_to_keep = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)]
    rows_to_drop = [(1, "b"), (2, "b"), (2, "b"), (None, None), (4, "a")]
    flagged_rows = [
        *((*row, True) for row in rows_to_keep),
        *((*row, False) for row in rows_to_drop),
    ]
    flagged_df = table(
        as_if_large, flagged_rows, "doc_id bigint, text string, stays boolean"
    )
    verdicts_df = flagged_df.select(verdicts.document_key(), "stays")
    filtered_df = verdicts.filter_by_verdict(
        flagged_df.drop("stays"), verdicts_df, col("stays")
    )
    assert_same_rows(filtered_df, make_documents(as_if_large, rows_to_keep))


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    remaining = [
        *CLEAN_DOCS,
        *(row for rows in BAD_DOCS_BY_STAGE.values() for row in rows),
    ]
    source_dir = write_source(spark, tmp_path, remaining)
    docs_df = make_documents(spark, remaining)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs_df, source_dir))
        for row in BAD_DOCS_BY_STAGE[name]:
            remaining.remove(row)
        assert filtered_df.dtypes == docs_df.dtypes
        assert sorted(collect_tuples(filtered_df)) == sorted(
            collect_tuples(make_documents(spark, remaining))
        ), name
        docs_df = filtered_df
    assert sorted(
        collect_tuples(pack(spark, docs_df, source_dir).select("doc_id"))
    ) == [row[:1] for row in CLEAN_DOCS]


@pytest.mark.parametrize("rows", [[], edge_case_rows(1)])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    pieces_pdf = corpus_pipeline.run(
        spark, write_source(spark, tmp_path, rows)
    ).toPandas()
    assert pieces_pdf.length.between(1, 1024).all() and pieces_pdf.empty == (not rows)
    assert not {1, 2, 3, 5} & set(pieces_pdf.doc_id)

"""End-to-end tests for the corpus pipeline. The low-quality and toxic documents are synthetic."""

import pytest

import corpus_pipeline
from popatlas.llm.scratch import materialise
from popatlas.runtime import create_local_table
from tests.compare import rows
from tests.llm.samples import prose, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_source(spark, source_dir, texts: list[tuple], toxic_ids: list[int]) -> str:
    docs = [
        (doc_id, text, None, "test", text and len(text) or None)
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(
        create_local_table(spark, docs, DOCUMENTS_SCHEMA),
        "kept",
        "score",
        "kept_text",
        "length",
    )
    docs_df.write.parquet(f"{source_dir}/documents.parquet")
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id, _ in texts]
    create_local_table(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{source_dir}/labels.parquet")
    return str(source_dir)


@pytest.mark.scenario
def test_each_stage_removes_expected_content(spark, tmp_path):
    clean = [(n, prose(n, 300)) for n in range(40)]
    low_quality = [
        (50 + n, prose(50 + n, 90).replace(" ", " | ")) for n in range(8)
    ] + [(58, None), (59, "")]
    toxic = [
        (60 + n, prose(60 + n, 90).replace("\n", " wretched gnashwit\n"))
        for n in range(25)
    ]
    duplicates = [
        clean[0],
        (90, clean[1][1]),
        (91, clean[2][1].replace("\n", " ")),
        (None, clean[3][1]),
    ]
    unique_text = prose(92, 300)
    partial_duplicate = 92, unique_text + clean[4][1][:500]
    source = write_source(
        spark,
        tmp_path,
        [*clean, *low_quality, *toxic, *duplicates, partial_duplicate],
        range(60, 85),
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{source}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialise(
            stage(spark, docs_df, source)
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(
                -1 if row["doc_id"] is None else row["doc_id"] for row in rows(docs_df)
            )
        )
    retained_ids = [*range(40), 92]
    duplicate_ids = [-1, 0, 90, 91]
    assert ids_by_stage[:2] == [
        sorted([*retained_ids, *duplicate_ids, *range(60, 85)]),
        sorted(retained_ids + duplicate_ids),
    ]
    assert ids_by_stage[2:] == [retained_ids, retained_ids]
    texts = {
        row["doc_id"]: (row["text"], row["n_chars"], row["kept_text"])
        for row in rows(docs_df)
    }
    assert texts == {
        doc_id: (text, len(text), "extra")
        for doc_id, text in [*clean, (92, unique_text)]
    }
    pieces = rows(corpus_pipeline.pack(spark, docs_df, source))
    assert (
        sorted(piece["doc_id"] for piece in pieces if piece["start"] == 0)
        == retained_ids
    )


@pytest.mark.scenario
def test_handles_empty_tables(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_source(spark, tmp_path, [], []))) == []

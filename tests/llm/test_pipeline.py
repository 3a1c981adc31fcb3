from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from airtally.folders import materialize
from airtally.llm.byte_bpe import decode_ids
from airtally.llm.queries import RANK_FILE, get_tokenizer_path
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {i: generate_text(i, 150) for i in range(40)}
SHARED_PASSAGE_DOCS = {
    50: f"{generate_text(50, 150)}<{PASSAGE}>",
    51: f"[{PASSAGE}]{generate_text(51, 150)}",
}
DUPLICATE_DOCS = {
    60: CLEAN_DOCS[0],
    61: replace_random_words(CLEAN_DOCS[1], 0, 1),
    None: CLEAN_DOCS[2],
}
# Synthetic, deliberately corrupted texts.
LOW_QUALITY_DOCS = {
    70: None,
    71: "too short",
    72: "### ".join(CLEAN_DOCS[3].split()),
    73: "again " * 100,
}
DEDUPLICATED_DOCS = CLEAN_DOCS | {
    doc_id: text.replace(PASSAGE, "") for doc_id, text in SHARED_PASSAGE_DOCS.items()
}


@pytest.fixture
def docs(spark):
    rows = [
        *(CLEAN_DOCS | SHARED_PASSAGE_DOCS | DUPLICATE_DOCS | LOW_QUALITY_DOCS).items(),
        (4, CLEAN_DOCS[4], None, None),
    ]
    return with_conflicting_columns(table(spark, rows), "kept", "key", "row", "sampled")


def test_each_stage_removes_only_targeted_content(spark, docs):
    expected = [
        [
            *(CLEAN_DOCS | SHARED_PASSAGE_DOCS | DUPLICATE_DOCS).items(),
            (4, CLEAN_DOCS[4]),
        ],
        (CLEAN_DOCS | SHARED_PASSAGE_DOCS).items(),
        DEDUPLICATED_DOCS.items(),
    ]
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        assert sorted(
            map(tuple, docs.select("doc_id", "text").collect()), key=repr
        ) == sorted(expected_rows, key=repr)


def test_run_encodes_about_half_of_cleaned_docs_and_removes_intermediate_checkpoints(
    spark, docs, tmp_path
):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    rows = decode_ids(
        corpus_pipeline.run(spark, str(tmp_path)), get_tokenizer_path(RANK_FILE)
    ).collect()
    assert (
        12 <= len(rows) <= 30
        and len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    )
    assert all(
        row.round_trips and row.decoded.decode() == DEDUPLICATED_DOCS[row.doc_id]
        for row in rows
    )


def test_run_handles_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_job_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name, condition):
        def apply(_spark, docs, _data_dir):
            started_stages.append(name)
            return docs.filter(
                raise_error("the cluster went away").cast("boolean")
                if name in failing_stages
                else condition
            )

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first", "doc_id < 30"), make_stage("second", "doc_id >= 10")],
    )
    table(spark, list(CLEAN_DOCS.items())).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_dir = tmp_path / "output"
    with pytest.raises(Exception, match="the cluster went away"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), str(output_dir))
    assert [path.name for path in output_dir.iterdir()] == ["first.parquet"]

    failing_stages.clear()
    corpus_pipeline.main([str(tmp_path), str(output_dir)])
    assert started_stages == ["first", "second", "second"]
    assert capsys.readouterr().out.splitlines() == [
        "first: 30 documents",
        "second: 20 documents",
    ]

"""Test the pipeline on a synthetic corpus that exercises all four stages."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import random_text
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_token_files import reference_token_ids
from tillflow.llm.packing import SEQUENCE_COSTS
from tillflow.llm.tasks import materialize

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64()}
    | dict.fromkeys(("text", "lang", "source"), pa.string())
    | dict.fromkeys(("n_chars", "kept", "row", "block", "n_tokens"), pa.int64())
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_data_dir(data_dir, rows, labels):
    doc_records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(doc_records, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    label_records = [
        {"doc_id": doc_id, "quality": quality} for doc_id, quality in labels.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(label_records, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(12)
    clean = {doc_id: random_text(rng, 60) for doc_id in range(200)} | {
        200: random_text(rng, 20_000)
    }
    low_quality = {
        doc_id: random_text(rng, 60).replace(" ", "### ") for doc_id in range(300, 360)
    }
    duplicate_or_short = {
        400: clean[1],
        401: f"{clean[2]} more",
        402: None,
        403: "too short",
    }
    # The password is a fake test value.
    text_with_secret = (
        f"{random_text(rng, 30)} password = not-a-real-one {random_text(rng, 30)}"
    )
    rows = [
        *(clean | low_quality | duplicate_or_short).items(),
        (500, text_with_secret),
        (7, clean[7]),
        (None, None),
    ]
    labels = dict.fromkeys(clean, 1) | dict.fromkeys(range(300, 340), 0)
    data_dir = write_data_dir(tmp_path, rows, labels)

    redacted = clean | {500: text_with_secret.replace("not-a-real-one", "[SECRET]")}
    expected_by_stage = [
        [row for row in rows if row[0] in {*clean, 400, 401, 500}],
        [*clean.items(), (500, text_with_secret)],
        redacted.items(),
    ]
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == DOCUMENTS_SCHEMA.names
        expected_rows = [(doc_id, text, len(text)) for doc_id, text in expected]
        assert_rows_equal(docs_df.select("doc_id", "text", "n_chars"), expected_rows)

    lengths = [
        (doc_id, len(ids) + 1)
        for doc_id, ids in zip(redacted, reference_token_ids(redacted.values()))
    ]
    assert_valid_packing(corpus_pipeline.run(spark, data_dir), lengths, SEQUENCE_COSTS)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_output_is_empty_when_no_documents_pass_filters(spark, tmp_path, rows):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_data_dir(tmp_path, rows, {})))
        == []
    )

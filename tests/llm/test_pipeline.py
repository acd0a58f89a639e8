"""End-to-end pipeline tests on a synthetic corpus with rows for every stage to remove."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error, upper

import corpus_pipeline
from tests.llm.support import (
    CLASHING_NAMES,
    clashing_columns_are_intact,
    make_document_table,
    replace_words,
    sort_rows,
    random_text,
    collect_sorted_tuples,
)
from tests.llm.test_bpe import RANKS_PATH, make_tiktoken_encoder
from tests.llm.test_toxicity import make_text_with_phrase

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_corpus(
    folder, rows: list[tuple], labels: dict[int, int], benchmark_items: list[str]
) -> str:
    docs = make_document_table(rows)
    for name in CLASHING_NAMES:
        docs = docs.append_column(name, pa.array(["mine"] * len(docs), pa.string()))
    pq.write_table(docs, folder / "documents.parquet")
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=LABEL_SCHEMA),
        folder / "labels.parquet",
    )
    benchmark = {
        "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), folder / "benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, monkeypatch):
    labels = {doc_id: int(doc_id % 3 == 0) for doc_id in range(100, 250)}
    labelled_rows = [
        (doc_id, make_text_with_phrase(doc_id, "zrump" * toxic))
        for doc_id, toxic in labels.items()
    ]
    long_text = random_text(11, 30_000)
    passage = random_text(12, 55)
    benchmark_item = random_text(13, 20)
    duplicate_rows = [(1, long_text), (2, replace_words(long_text, 5)), (9, "")]
    partial_repeat_row = (4, f"{random_text(14, 90)} {passage} end")
    full_repeat_row = (5, passage)
    contaminated_row = (6, f"{random_text(15, 9)} {replace_words(benchmark_item, 7)}")
    retained_rows = [
        (1, long_text),
        (3, f"{passage} {random_text(16, 90)}"),
        (8, None),
        (None, "x"),
    ]
    rows = [
        *labelled_rows,
        *retained_rows,
        *duplicate_rows,
        partial_repeat_row,
        full_repeat_row,
        contaminated_row,
    ]
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda _: str(tmp_path / "stages")
    )
    tokens_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, labels, [benchmark_item])
    )

    expected_changes = [
        ([row for row in labelled_rows if labels[row[0]]], []),
        (duplicate_rows, []),
        ([partial_repeat_row, full_repeat_row], [(4, f"{random_text(14, 90)} end")]),
        ([contaminated_row], []),
    ]
    for (name, _), (removed, added) in zip(corpus_pipeline.STAGES, expected_changes):
        for row in removed:
            rows.remove(row)
        rows += added
        stage_df = spark.read.parquet(str(tmp_path / "stages" / name))
        assert (
            stage_df.dtypes
            == spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
        )
        assert collect_sorted_tuples(stage_df, "doc_id", "text") == sort_rows(
            rows
        ) and clashing_columns_are_intact(stage_df)
        assert stage_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()

    encode = make_tiktoken_encoder(RANKS_PATH)
    encoded_docs = ((doc_id, encode(text or "")) for doc_id, text in rows)
    assert collect_sorted_tuples(tokens_df) == sort_rows(
        (doc_id, ids, len(ids), True) for doc_id, ids in encoded_docs
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, [])).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    input_dir = write_corpus(tmp_path, [(1, "a"), (2, "b"), (3, "c")], {}, [])
    output_dir = str(tmp_path / "stages")
    started_stages = []

    def first_stage(spark, docs, sf_dir):
        started_stages.append("first")
        return docs.filter("doc_id > 1")

    def second_stage(spark, docs, sf_dir):
        started_stages.append("second")
        text = (
            upper("text")
            if started_stages.count("second") > 1
            else raise_error("stopped").cast("string")
        )
        return docs.withColumn("text", text)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.run(spark, input_dir, output_dir)
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, input_dir, output_dir), "text"
    ) == [("B",), ("C",)]

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", input_dir, output_dir])
    corpus_pipeline.main()
    assert capsys.readouterr().out == f"{output_dir}/second-retry-1\n"
    assert started_stages == ["first", "second", "second"]

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_inputs(texts) -> str:
        docs = documents(spark, texts).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
        with_conflicting_columns(docs).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        benchmark_df = spark.createDataFrame(
            [(0, generate_text("item", 30))], "item_id long, text string"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_inputs


def test_each_stage_processes_previous_stage_output(spark, folder_with, tmp_path):
    story = generate_text("story", 200)
    passage = generate_text("passage", 60)
    texts = [
        story,
        "### " * 40,
        None,
        story,
        f"{story} again",
        f"{generate_text(5, 90)} {passage}",
    ]
    texts += [
        f"{passage}|{generate_text(6, 90)}",
        f"{generate_text(7, 90)} {generate_text('item', 30)}",
    ]
    input_dir = folder_with(
        [*texts, (0, story), (None, generate_text("no id", 40_000))]
    )
    docs, ids_per_stage = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, input_dir).write.parquet(str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).schema == docs.schema
        docs = spark.read.parquet(str(tmp_path / name))
        ids_per_stage.append(
            "".join(sorted(str(row.doc_id)[0] for row in docs.collect()))
        )
    assert ids_per_stage == ["0034567N", "0567N", "0567N", "056N"]
    trimmed = docs.filter("doc_id = 6").first()
    assert (trimmed.text, trimmed.n_chars) == (
        f"|{generate_text(6, 90)}",
        len(generate_text(6, 90)) + 1,
    )

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    assert {row.doc_id for row in pieces_df.collect()} == {0, 5, 6, None}


def test_empty_input(spark, folder_with):
    assert corpus_pipeline.run(spark, folder_with([])).collect() == []

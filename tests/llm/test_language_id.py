from zlib import crc32

import numpy as np
import pytest

from riskloom.llm.byte_gru import PAD, ByteGru, TrainingConfig
from riskloom.llm.language_id import fit_identifier, identify_languages
from riskloom.llm.queries import predicted_languages, read_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"


def to_cyrillic(text: str) -> str:
    """Map Latin letters to Cyrillic to create a second synthetic language."""
    return "".join(chr(ord(char) + 975) if char.isalpha() else char for char in text)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [(generate_text(i, 30), "la") for i in range(60)] + [
        (None, "xx"),
        ("123", "xx"),
        ("abc", None),
    ]
    rows += [(to_cyrillic(generate_text(i, 30)), "cy") for i in range(6)]
    return fit_identifier(
        spark.createDataFrame(rows, LABELLED_TEXT_SCHEMA), 30, TrainingConfig(steps=60)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteGru(*(weights.astype(float) for weights in ByteGru.random(3, 2, rng)))
    windows = np.array([[1, 2, 1, 0, 2], [2, 0, 1, PAD, PAD]])
    labels = np.array([1, 0])

    def loss(step: float, direction: ByteGru) -> float:
        perturbed = ByteGru(
            *(weights + step * delta for weights, delta in zip(model, direction))
        )
        return -np.log(
            perturbed.probabilities(windows)[:, labels, [0, 1]][windows.T != PAD]
        ).mean()

    for param_index, gradient in enumerate(model.gradients(windows, labels)):
        direction = ByteGru(
            *(
                (i == param_index) * rng.normal(size=w.shape)
                for i, w in enumerate(model)
            )
        )
        slope = (loss(1e-6, direction) - loss(-1e-6, direction)) / 2e-6
        assert (gradient * direction[param_index]).sum() == pytest.approx(
            slope, rel=1e-5
        )


def test_labels_every_byte(identifier):
    latin = generate_text("one", 40)
    labels = identifier.label_bytes(latin + to_cyrillic(latin))
    assert len(labels) == len((latin + to_cyrillic(latin)).encode())
    assert set(labels[: len(latin) - 48]) == {"la"} and set(
        labels[len(latin) + 48 :]
    ) == {"cy"}


def test_predicts_from_full_text_and_marks_text_without_letters_undetermined(
    spark, identifier
):
    long_text = generate_text(1, 5_000) + to_cyrillic(generate_text(2, 30_000))
    texts = [long_text, generate_text(3, 9), None, "", "12 ?!", (None, "жж"), (2, None)]
    docs = with_conflicting_columns(documents(spark, texts))
    predictions_df = identify_languages(docs, identifier)
    rows = collect_by_id(predictions_df)
    assert [rows[i].lang_pred for i in (0, 1, None)] == ["cy", "la", "cy"]
    assert {rows[i][1:] for i in (2, 3, 4)} == {("und", 0.0)}
    assert 0.8 < rows[0].score < 0.95 and predictions_df.count() == len(texts)
    assert identify_languages(docs.limit(0), identifier).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    untrained = fit_identifier(spark.createDataFrame([], LABELLED_TEXT_SCHEMA))
    assert identify_languages(documents(spark, ["abc"]), untrained).collect() == [
        (0, "und", 0.0)
    ]


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = collect_by_id(read_table(spark, sample_dir, "documents"))
    rows = predicted_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id].lang
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )

"""Language identification using a byte-level recurrent network, mean-pooled over each text.

Texts are split into consecutive windows with independent hidden states. This covers texts of any
length without truncation and allows thousands of windows to be processed in parallel.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import segment_ids, spread
from riskloom.llm.byte_gru import PAD, ByteGru, TrainingConfig
from riskloom.llm.texts import flatten_to_bytes

UNDETERMINED = "und"
WINDOW = 48
SAMPLE_TEXTS = 4_000

_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARS = 8 * WINDOW
_WINDOWS_PER_BATCH = 512


class LanguageIdentifier(NamedTuple):
    languages: list[str]
    network: ByteGru | None

    def label_bytes(self, text: str) -> list[str]:
        """Return the most likely language for each UTF-8 byte, to locate language switches."""
        data, offsets = flatten_to_bytes(pa.array([text]))
        if self.network is None or not text:
            return [UNDETERMINED] * len(data)
        labels = self.network.probabilities(
            _extract_windows(data, *_window_bounds(offsets)[1:])
        ).argmax(axis=1)
        return [self.languages[label] for label in labels.T.ravel()[: len(data)]]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes."""
        data, offsets = flatten_to_bytes(texts)
        text_idx, starts, ends = _window_bounds(offsets)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            byte_probs = self.network.probabilities(
                _extract_windows(data, starts[batch], ends[batch])
            )
            np.add.at(prob_sums, text_idx[batch], byte_probs.sum(axis=0).T)
        return prob_sums / np.maximum(np.diff(offsets), 1)[:, None]

    def predict(self, text: Column) -> Column:
        """Return a struct column with ``lang_pred`` and its probability, ``score``.

        Null texts and texts with no letters get ``und`` with score 0, as does every text if there
        was no usable training data.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null("")
            labels = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            if self.network is not None:
                has_letter = np.asarray(
                    pc.match_substring_regex(texts, _LETTER_PATTERN)
                )
                probs = self.probabilities(texts)[has_letter]
                labels[has_letter] = np.take(self.languages, probs.argmax(axis=1))
                scores[has_letter] = probs.max(axis=1).clip(0, 1)
            columns = [pa.array(labels, pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return F.arrow_udf(predict_batch, "lang_pred string, score double")(
            text.cast("string")
        )


def fit_identifier(
    labelled_docs: DataFrame,
    sample_size: int = SAMPLE_TEXTS,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, skipping rows with a null in either or with no letters.

    The network is trained in a single process, on one excerpt from each of at most ``sample_size``
    texts. Sampling is hash-based and stratified evenly by language, so it does not depend on the
    input partitioning, and duplicate texts count once.
    """
    sample = _sample_excerpts(labelled_docs, sample_size).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    if not len(sample):
        return LanguageIdentifier([], None)

    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    data, offsets = flatten_to_bytes(sample["excerpt"].combine_chunks())
    text_idx, starts, ends = _window_bounds(offsets)
    network = ByteGru.fit(
        _extract_windows(data, starts, ends), labels[text_idx], config
    )
    return LanguageIdentifier(languages.tolist(), network)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, without a shuffle.

    Predictions depend only on the row's text. Duplicate rows and null ids pass through, empty input
    produces no rows, and extra columns are ignored. Ties are broken alphabetically by language.
    """
    predictions = docs.select(
        "doc_id", identifier.predict(F.col("text")).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def _sample_excerpts(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    texts = labelled_docs.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = dict(texts.groupBy("lang").count().take(sample_size + 1))
    if len(lang_counts) > sample_size:
        raise ValueError(f"a sample of {sample_size} texts cannot cover all languages")
    quota = sample_size // max(len(lang_counts), 1)

    # Pre-sample so that only a few times each language's quota is shuffled, at any table size.
    fractions = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit([8 * quota / n for n in lang_counts.values()])
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    start = (text_hash % F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))).cast(
        "int"
    )
    excerpt = F.substring("text", start + 1, _EXCERPT_CHARS)
    return (
        texts.filter(
            text_hash / 2.0**63 < fractions.cast("map<string,double>")[F.col("lang")]
        )
        .filter(F.col("text").rlike(_LETTER_PATTERN))
        .select("lang", text_hash.alias("draw"), excerpt.alias("excerpt"))
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= quota)
    )


def _window_bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, its start offset and the end offset of its text."""
    window_counts = -(-np.diff(offsets) // WINDOW)
    text_idx = segment_ids(window_counts)
    return (
        text_idx,
        offsets[text_idx] + WINDOW * spread(0, window_counts),
        offsets[text_idx + 1],
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(WINDOW)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.int16(PAD)
    )

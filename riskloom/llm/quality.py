"""Filter documents with a short-circuiting cascade of quality rules.

For independent filters, expected cost is minimized by running them in descending order of rejection
rate per unit cost. Both are estimated from a sample. Rule order affects the runtime and which rule
is reported for a rejection, but never whether a document is kept.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import filterfalse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SAMPLE_SIZE = 2_000

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8
_BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•", "·", "‣"))
_ELLIPSES = (b"...", "…".encode())
# Treat every non-ASCII character as a letter to avoid penalizing non-Latin scripts.
_LETTER_PATTERN = re.compile(rb"[A-Za-z\x80-\xff]")


class Text:
    """A document being evaluated. Its metrics are computed lazily and cached."""

    def __init__(self, data: bytes):
        self.data = data
        self.words = data.split()
        self.measured: dict[str, int] = {}

    def __getitem__(self, metric: str) -> int:
        if metric not in self.measured:
            self.measured[metric] = METRICS[metric](self)
        return self.measured[metric]

    def lines(self) -> list[bytes]:
        """Return the non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]


def _count_duplicate_lines(text: Text) -> int:
    lines = text.lines()
    return len(lines) - len(set(lines))


def _count_duplicate_line_bytes(text: Text) -> int:
    lines = text.lines()
    return sum(map(len, lines)) - sum(map(len, set(lines)))


def _count_words_in_repeats(text: Text) -> int:
    ngrams = list(zip(*(text.words[shift:] for shift in range(_REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW


def _count_words_without_letters(text: Text) -> int:
    return sum(
        1
        for _ in filterfalse(
            _LETTER_PATTERN.search, filterfalse(bytes.isalpha, text.words)
        )
    )


METRICS: dict[str, Callable[[Text], int]] = {
    "n_bytes": lambda text: len(text.data),
    "n_words": lambda text: len(text.words),
    "word_chars": lambda text: len(b"".join(text.words).decode(errors="replace")),
    "n_symbols": lambda text: len(text.data) - len(text.data.translate(None, _SYMBOLS)),
    "n_lines": lambda text: len(text.lines()),
    "n_dup_lines": _count_duplicate_lines,
    "dup_line_bytes": _count_duplicate_line_bytes,
    "n_repeat_words": _count_words_in_repeats,
    "n_letterless_words": _count_words_without_letters,
    "n_top_word": lambda text: max(Counter(text.words).values(), default=0),
    "n_bullet_lines": lambda text: sum(
        line.lstrip().startswith(_BULLETS) for line in text.lines()
    ),
    "n_cut_lines": lambda text: sum(
        line.rstrip().endswith(_ELLIPSES) for line in text.lines()
    ),
}


class QualityRule(NamedTuple):
    name: str
    rejects: Callable[[Text], bool]


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and mean CPU time per document, measured on a sample."""

    rule: QualityRule
    rejection_rate: float
    nanoseconds: float


def max_ratio_rule(
    name: str, numerator: str, max_percent: int, denominator: str
) -> QualityRule:
    """Build a rule that rejects texts where the ratio of two metrics exceeds ``max_percent``."""
    return QualityRule(
        name, lambda text: 100 * text[numerator] > max_percent * text[denominator]
    )


def blocked_words(words: Iterable[str]) -> QualityRule:
    """Build a rule rejecting texts with any of ``words``, ignoring case and adjacent punctuation."""
    blocklist = frozenset(word.casefold() for word in words)

    def contains_blocked_word(text: Text) -> bool:
        casefolded = text.data.decode(errors="replace").casefold()
        return not blocklist.isdisjoint(re.findall(r"\w+", casefolded))

    return QualityRule("blocked_words", contains_blocked_word)


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

RULES = (
    QualityRule("too_short", lambda text: text["n_words"] < MIN_WORDS),
    QualityRule("short_words", lambda text: text["word_chars"] < 2 * text["n_words"]),
    QualityRule("long_words", lambda text: text["word_chars"] > 15 * text["n_words"]),
    max_ratio_rule("repeated_phrases", "n_repeat_words", MAX_REPEAT_PERCENT, "n_words"),
    max_ratio_rule("repeated_lines", "dup_line_bytes", 30, "n_bytes"),
    max_ratio_rule("dominant_word", "n_top_word", 30, "n_words"),
    max_ratio_rule("symbols", "n_symbols", 20, "n_words"),
    max_ratio_rule("few_letters", "n_letterless_words", 30, "n_words"),
    max_ratio_rule("bullet_list", "n_bullet_lines", 90, "n_lines"),
    max_ratio_rule("cut_lines", "n_cut_lines", 30, "n_lines"),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``kept``, ``rejected_by`` and the metrics in ``report`` for each row.

    Words are split on ASCII whitespace. Null or empty text has no words, and all its metrics are 0.
    Each text is evaluated independently and in full, so duplicate rows and null ids pass through
    and empty input returns no rows. Other columns are ignored. Documents are not shuffled.
    """
    result_col = _build_rule_cascade(docs, rules, report, sample_size)
    return docs.select("doc_id", result_col.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    return docs.where(_build_rule_cascade(docs, rules, (), sample_size)["kept"])


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_size`` texts and rank them by rejection rate per cost.

    Metrics in ``report`` are always computed, so they do not count toward any rule's cost. Rules
    that rejected nothing are ordered cheapest first.
    """

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for text in _iter_texts(batch["text"])
                for row in _profile_rules(text, rules, report)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    texts = docs.select(F.col("text").cast("string"))
    sample = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0)
    profile = sample.mapInArrow(
        profile_batches, "rule long, rejected long, nanoseconds long"
    )
    means = {
        row[0]: row[1:]
        for row in profile.groupBy("rule").avg(*profile.columns[1:]).collect()
    }
    estimates = [
        RuleEstimate(rule, *means.get(index, (0, 1)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda e: (-e.rejection_rate / e.nanoseconds, e.nanoseconds)
    )


def _profile_rules(
    text: Text, rules: Sequence[QualityRule], report: Sequence[str]
) -> Iterator[dict]:
    precomputed = {metric: text[metric] for metric in report}
    for index, rule in enumerate(rules):
        text.measured = dict(precomputed)
        start_ns = time.thread_time_ns()
        rejected = rule.rejects(text)
        elapsed_ns = max(time.thread_time_ns() - start_ns, 1)
        yield {"rule": index, "rejected": int(rejected), "nanoseconds": elapsed_ns}


def _build_rule_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    report: Sequence[str],
    sample_size: int,
) -> Column:
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(docs, rules, report, sample_size)
    ]
    metric_fields = [(metric, pa.int64()) for metric in report]
    result_type = pa.struct(
        [("kept", pa.bool_()), ("rejected_by", pa.string()), *metric_fields]
    )

    def evaluate_text(text: Text) -> tuple:
        rejected_by = next(
            (rule.name for rule in ordered_rules if rule.rejects(text)), None
        )
        return rejected_by is None, rejected_by, *(text[metric] for metric in report)

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(text) for text in _iter_texts(texts)], result_type
        )

    return F.arrow_udf(evaluate_batch, from_arrow_type(result_type))(
        F.col("text").cast("string")
    )


def _iter_texts(column: pa.Array) -> Iterator[Text]:
    return (Text(value.as_py() or b"") for value in column.cast(pa.large_binary()))

import re

from riskloom.llm import quality
from riskloom.llm.quality import (
    QualityRule,
    drop_low_quality,
    estimate_rules,
    evaluate_quality,
)
from riskloom.llm.queries import quality_verdicts, read_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_quality_metrics(text) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngram_starts, repeated_positions = {}, set()
    for start in range(len(words) - 7):
        if (
            first := ngram_starts.setdefault(" ".join(words[start : start + 8]), start)
        ) != start:
            repeated_positions |= {*range(first, first + 8), *range(start, start + 8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force_on_edge_cases(spark, tmp_path):
    phrase = "one two three four five six seven eight nine"
    texts = [None, "", " \n \n", "a\xa0é\x0b𝔘 <#>\r\nx\nx\nx \n", "a " * 9]
    texts += [generate_text(1, 19), generate_text(1, 20)]
    texts += [
        f"{phrase} {generate_text(2, num_words)} {phrase}"
        for num_words in (41, 42, 80_000)
    ]
    docs = documents(spark, [*texts, (None, "no id"), (1, "")])
    with_conflicting_columns(docs).write.parquet(str(tmp_path / "documents.parquet"))
    rows = quality_verdicts(spark, str(tmp_path)).collect()
    texts = dict(docs.collect())
    assert len(rows) == docs.count()
    for row in rows:
        assert row[1:] == (
            *brute_force_quality_metrics(texts[row.doc_id]),
            not row.base_failed,
        )


def test_each_rule_rejects_violations_and_accepts_clean_text():
    words = generate_text(1, 60).split()
    violations = {
        "too_short": "a few words",
        "short_words": " ".join("".join(words)),
        "long_words": " ".join(word * 9 for word in words),
        "repeated_phrases": " ".join(words * 2),
        "repeated_lines": "\n".join(words[:9] * 2),
        "dominant_word": " buy ".join(words),
        "symbols": "$$ ".join(words),
        "few_letters": " 42 ".join(words),
        "bullet_list": "".join(f"• {word}\n" for word in words),
        "cut_lines": "...\n".join(words),
        "blocked_words": "Such SPAM!",
    }
    for rule in (*quality.RULES, quality.blocked_words(["spam"])):
        assert rule.rejects(quality.Text(violations[rule.name].encode())), rule.name
        assert not rule.rejects(quality.Text(" ".join(words).encode())), rule.name


def test_rules_are_ordered_by_rejection_rate_per_cost_and_short_circuit(spark):
    slow_calls = spark.sparkContext.accumulator(0)

    def slow_predicate(text):
        slow_calls.add(1)
        return sum(range(300_000)) > 0 and len(text.words) < 90

    rules = [
        QualityRule("never", lambda text: False),
        QualityRule("slow", slow_predicate),
        QualityRule("cheap", lambda text: len(text.words) < 70),
    ]
    docs = documents(spark, [generate_text(i, i) for i in range(100)])
    estimates = estimate_rules(docs, rules)
    assert [(e.rule.name, e.rejection_rate) for e in estimates] == [
        ("cheap", 0.7),
        ("slow", 0.9),
        ("never", 0),
    ]
    evaluated_df = evaluate_quality(docs, rules)
    calls_before = slow_calls.value
    reasons = [row.rejected_by for row in sorted(evaluated_df.collect())]
    assert reasons == ["cheap"] * 70 + ["slow"] * 20 + [None] * 10
    assert slow_calls.value - calls_before == 30


def test_filter_preserves_columns_and_handles_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, [generate_text(1, 50), None]))
    assert drop_low_quality(docs).collect() == docs.filter("doc_id = 0").collect()
    assert drop_low_quality(docs.limit(0)).collect() == []


def test_predictions_match_sample_labels(spark, sample_dir):
    predictions = collect_by_id(
        quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    )
    labels = read_table(spark, sample_dir, "labels").collect()
    labels = [row for row in labels if row.doc_id in predictions]
    for label in (0, 1):
        correct = [
            predictions[row.doc_id].kept == label
            for row in labels
            if row.quality == label
        ]
        assert sum(correct) > (0.9, 0.99)[label] * len(correct)

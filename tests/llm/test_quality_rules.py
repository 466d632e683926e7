"""Tests that counts match a reference implementation, failing lines are removed, and good documents are kept."""

import re
from collections import Counter

from cardloom.llm.jobs import line_quality_verdicts, read_corpus_table
from cardloom.llm.quality_rules import LINE_RULES, clean_documents, evaluate_documents
from tests.comparison import get_physical_plan, collect_by_key
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic navigation, boilerplate and spam lines, mapped to the rule they fail (None for valid lines).
LINE_CASES = {
    "Home | News | Contact us.": "navigation",
    "Start » Garden » Tools": "navigation",
    "[Back to top]": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "Copyright 2019 Nobody. All rights reserved.": "boilerplate",
    "a heading that never ends": "punctuation",
    "BUY!! IT!! NOW!!": "punctuation",
    "cheap$$$ pills### here.": "punctuation",
    "  \t": None,
    "She asked, “Is 3 > 2 in every one of these systems?”": None,
    "これは文です。": None,
    f"{generate_text(3, 30)} Its privacy policy was discussed at length.\r": None,
}


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    texts = ["a " * 8, "a " * 9, "la " * 50_000, "x.\n\n\nx.\nx. \n#<x>\nx."]
    texts.append(
        f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"
    )
    rows = make_edge_case_documents() + [(20, text, "a") for text in texts]
    evaluated = evaluate_documents(add_conflicting_columns(documents(spark, rows)))
    assert collect_row_counts(evaluated, "text", *COUNT_COLUMNS) == Counter(
        (text, *compute_expected_counts(text)) for _, text, _ in rows
    )
    assert evaluated.filter(
        "kept AND base_failed OR text IS NULL AND clean_text IS NOT NULL"
    ).isEmpty()


def test_lines_are_flagged_by_expected_rule_and_removed(spark):
    body = generate_text(1, 120)
    evaluated = collect_by_key(
        evaluate_documents(
            documents(spark, [(1, f"{line}\n{body}", line) for line in LINE_CASES])
        ),
        "source",
    )
    for line, rule in LINE_CASES.items():
        assert [name for name in LINE_RULES if evaluated[line][f"n_{name}_lines"]] == [
            rule
        ] * bool(rule), line
        assert evaluated[line].kept and evaluated[line].clean_text == (
            body if rule else evaluated[line].text
        )


def test_rejects_document_when_over_thirty_percent_is_removed(spark):
    body = " ".join(f"w{index:04d}" for index in range(27)) + " last."
    docs = add_conflicting_columns(
        documents(spark, [(size, f"{body}\n{'x' * size}", "a") for size in (60, 61)])
    )
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert collect_row_counts(cleaned, "doc_id", "text") == Counter([(60, body)])


def test_handles_empty_input(spark):
    assert clean_documents(documents(spark, [])).count() == 0


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, small_dir):
    result = line_quality_verdicts(spark, small_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))
    labelled = result.filter("NOT base_failed").join(
        read_corpus_table(spark, small_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_row_counts(labelled, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]

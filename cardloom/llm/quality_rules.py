"""Line-level quality filtering using only DataFrame operations, with no shuffle.

Each line is checked against navigation, boilerplate and punctuation rules, and failing lines are removed. A document
is rejected if this removes too much of its text, or if it is too short or too repetitive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardloom.llm.documents import (
    WORD_PATTERN,
    bind_value,
    count_matches,
    covered_length,
    extract_matches,
    merge_spans,
    evaluate_once,
    packed,
    flatten_row,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched only when they make up the entire line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "log ?in",
    "(?:main )?menu",
    "(?:next|previous) (?:page|post|article)",
    "read more",
    "share (?:this|on \\w+)",
    "sign (?:in|up)",
    "skip to (?:main )?content",
)
# Phrases found in consent banners, footers, licence notices and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "todos los derechos reservados",
    "tous droits réservés",
    "(?:©|copyright(?: \\(c\\))?) ?\\d{4}",
    "(?:accept(?: all)?|uses?) cookies",
    "(?:cookie|privacy) policy",
    "terms of (?:service|use)",
    "enable javascript",
    "subscribe to our newsletter",
    "licensed under",
    "released under the \\S+ licen[cs]e",
    "lorem ipsum",
)

_MENU_SEPARATOR = r"\||\s[>»›·•/](?=\s)"
_SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]?(?!\S)|[。！？]"""
_PUNCTUATION_RUN = r"[!?#*$%&<>=~^]{2,}"
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. The ``*_share`` fields are ratios relative to a line's word count."""

    max_separator_share: float = 0.2
    max_punctuation_run_share: float = 0.3
    max_boilerplate_words: int = 25
    max_lost_percent: int = 30
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a
    word and duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated n-gram). ``base_failed``
    flags too few words or too many repeated words. Metrics from the line rules: ``n_<rule>_lines``, which counts
    each line under the first rule it fails, and ``lost_chars``, the number of characters in those lines' words.

    Lines without words are always kept. Null and empty texts have all counts 0 and are rejected; their
    ``clean_text`` equals the input. Each row is evaluated independently on its full text, regardless of length, so
    duplicate rows get identical results. A value exactly at a threshold passes. Other columns pass through unless
    an added column has the same name, and empty input produces empty output.
    """
    return flatten_row(_evaluate_rules(docs, rules), **_quality_metrics(rules))


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows ``evaluate_documents`` keeps, with failing lines removed from ``text`` and no added columns."""
    metrics = _quality_metrics(rules)
    return flatten_row(
        _evaluate_rules(docs, rules).filter(metrics["kept"]), text=metrics["clean_text"]
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_word_stats(words: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("all"),
            length(concat_ws("", words)).cast("bigint").alias("chars"),
            _count_repeated_words(words, rules.repeat_window).alias("repeated"),
        )

    def evaluate_line(line: Column) -> Column:
        failed_rule = bind_value(
            count_matches(line),
            lambda n_words: _first_failed_rule(line, n_words, rules),
        )
        return struct(line.alias("text"), failed_rule.alias("fault"))

    packed_docs = packed(
        docs,
        words=evaluate_once(bind_value(extract_matches("text"), compute_word_stats)),
    )
    return packed_docs.withColumn(
        "lines",
        evaluate_once(
            transform(split(coalesce("row.text", lit("")), "\n"), evaluate_line)
        ),
    )


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all of them."""
    is_menu = count_matches(line, _MENU_SEPARATOR) > rules.max_separator_share * n_words
    is_nav_label = line.rlike(rf"(?iU)^\W*+(?:{'|'.join(NAVIGATION_LABELS)})\W*+$")
    is_boilerplate = (n_words <= rules.max_boilerplate_words) & line.rlike(
        f"(?iu){'|'.join(BOILERPLATE_PHRASES)}"
    )
    has_excess_punctuation = (
        count_matches(line, _PUNCTUATION_RUN)
        > rules.max_punctuation_run_share * n_words
    )
    return (
        when(n_words == 0, None)
        .when(is_menu | is_nav_label, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(has_excess_punctuation | ~line.rlike(_SENTENCE_END), "punctuation")
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. Sorting is skipped when all n-gram hashes are distinct."""
    starts = sequence(lit(1), size(words) - ngram_size + 1)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, ngram_size)).alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == get(sorted_ngrams, i - 1)["text"]) | (
                ngram["text"] == get(sorted_ngrams, i + 1)["text"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    def count_covered_words(duplicate_starts: Column) -> Column:
        return covered_length(
            merge_spans(
                duplicate_starts,
                transform(duplicate_starts, lambda start: start + ngram_size),
            )
        )

    return (
        when(size(words) <= ngram_size, 0)
        .when(size(array_distinct(hashes)) == size(words) - ngram_size + 1, 0)
        .otherwise(
            bind_value(
                bind_value(
                    sort_array(transform(starts, build_ngram)), find_duplicate_starts
                ),
                count_covered_words,
            )
        )
    )


def _quality_metrics(rules: QualityRules) -> dict[str, Column]:
    word_stats = col("words")
    lines = col("lines")
    text = col("row.text")
    lines_with_words = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    passed_lines = F.filter(lines, lambda line: line["fault"].isNull())["text"]
    failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())["text"]
    lost_chars = length(
        concat_ws("", extract_matches(concat_ws(" ", failed_lines)))
    ).cast("bigint")
    base_failed = (word_stats["all"] < rules.min_words) | (
        100 * word_stats["repeated"] > rules.max_repeat_percent * word_stats["all"]
    )

    def count_failed_lines(rule: str) -> Column:
        return size(
            F.filter(lines["fault"], lambda failed_rule: failed_rule == rule)
        ).cast("bigint")

    return {
        "n_words": word_stats["all"],
        "word_chars": word_stats["chars"],
        "n_symbols": count_matches(text, _SYMBOL),
        "n_dup_lines": bind_value(
            lines_with_words, lambda texts: size(texts) - size(array_distinct(texts))
        ).cast("bigint"),
        "n_repeat_words": word_stats["repeated"],
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * lost_chars <= rules.max_lost_percent * word_stats["chars"]),
        **{f"n_{rule}_lines": count_failed_lines(rule) for rule in LINE_RULES},
        "lost_chars": lost_chars,
        "clean_text": when(text.isNotNull(), concat_ws("\n", passed_lines)),
    }

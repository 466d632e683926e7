"""Tests that per-section token counts match a character-level reference implementation."""

import os
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, lit, struct, transform

from cardloom.llm.jobs import VOCABULARY_FILE, read_corpus_table, section_token_counts
from cardloom.llm.token_counts import (
    CROSSING_RULES,
    Vocabulary,
    count_tokens,
    concat_fields_with_sections,
    split_lead_and_paragraphs,
)
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)

MERGED_TOKENS = [
    b"ab",
    b"abc",
    b"abcd",
    b" b",
    b" ba",
    b" d",
    b" de",
    b"m\xc3",
    b"\xa9n",
    b"\n\n",
]
TOY_VOCABULARY = Vocabulary(
    {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *MERGED_TOKENS]
        )
    }
)


def build_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def compute_expected_token_counts(text, section_lengths, rule):
    char_to_section = [
        section
        for section, length in enumerate(section_lengths)
        for _ in range(length or 0)
    ]
    byte_to_char = [
        index for index, character in enumerate(text) for _ in character.encode()
    ]
    encoding = build_tiktoken_encoding(TOY_VOCABULARY)
    counts = [0] * len(section_lengths)
    crossing_count = 0
    offset = 0
    tokens = encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
    for token in tokens:
        char_indices, offset = sorted(
            set(byte_to_char[offset : offset + len(token)])
        ), offset + len(token)
        if overlaps := Counter(
            char_to_section[index]
            for index in char_indices
            if index < len(char_to_section)
        ):
            counts[
                {
                    "most": overlaps.most_common(1)[0][0],
                    "first": min(overlaps),
                    "last": max(overlaps),
                }[rule]
            ] += 1
            crossing_count += len(overlaps) > 1
    return len(tokens), crossing_count, len(tokens) - sum(counts), tuple(counts)


@pytest.mark.parametrize("rule", CROSSING_RULES)
def test_edge_case_documents_and_sections_match_reference(spark, rule):
    section_lengths = [1, 2, 0, None, -4, 3, 1, 1, 7, 12, 100_001]
    rows = [
        *make_edge_case_documents(),
        (20, "abcdabcd ménimé ba de", ""),
        (21, "<|endoftext|>", ""),
    ]
    sections = transform(
        lit(section_lengths), lambda length: struct(lit("part"), length)
    )
    result_rows = count_tokens(
        add_conflicting_columns(documents(spark, rows)), TOY_VOCABULARY, sections, rule
    ).collect()
    actual = Counter(
        (*row[:4], tuple(section.n_tokens for section in row.sections))
        for row in result_rows
    )
    assert actual == Counter(
        (doc_id, *compute_expected_token_counts(text or "", section_lengths, rule))
        for doc_id, text, _ in rows
    )


def test_token_starting_at_lead_trailing_space_counts_toward_next_section(spark):
    row = count_tokens(
        documents(spark, [(1, "ab. ba\n\nabcd", "")]),
        TOY_VOCABULARY,
        split_lead_and_paragraphs(),
    ).first()
    assert list(map(tuple, row.sections)) == [
        ("lead", 0, 4, 2),
        ("paragraph", 4, 8, 3),
        ("paragraph", 8, 12, 1),
    ]
    assert (row.n_tokens, row.n_crossing) == (6, 1)


def test_fields_are_concatenated_before_tokenization(spark):
    text, sections = concat_fields_with_sections(["source", "text"], separator="")
    docs = documents(spark, [(1, "d de", "abc"), (2, "ab", None)]).withColumns(
        {"text": text, "parts": sections}
    )
    counts_df = count_tokens(docs, TOY_VOCABULARY, col("parts")).selectExpr(
        "doc_id", "sections.n_tokens"
    )
    assert dict(counts_df.collect()) == {1: [1, 1], 2: [0, 1]}


def test_null_sections_and_empty_input(spark):
    assert count_tokens(
        documents(spark, [(1, "ab ab", "")]), TOY_VOCABULARY, lit(None)
    ).first()[1:] == (3, 0, 3, [])
    assert (
        count_tokens(
            documents(spark, []), TOY_VOCABULARY, split_lead_and_paragraphs()
        ).count()
        == 0
    )


def test_very_long_runs_of_one_character_class(spark):
    docs = documents(spark, [(1, "ab" * 600_000, ""), (2, " " * 1_200_000 + "x", "")])
    counts_df = count_tokens(docs, TOY_VOCABULARY, split_lead_and_paragraphs())
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == {
        1: 600_000,
        2: 1_200_001,
    }


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary file"
)
def test_job_counts_match_tiktoken(spark, small_dir):
    encoding = build_tiktoken_encoding(
        Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )
    docs = read_corpus_table(spark, small_dir).collect()
    expected_counts = {
        row.doc_id: len(encoding.encode_ordinary(row.text)) for row in docs
    }
    counts_df = section_token_counts(spark, small_dir).selectExpr(
        "doc_id",
        "n_tokens",
        "aggregate(sections.n_tokens, 0L, (total, each) -> total + each)",
    )
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, count, count) for doc_id, count in expected_counts.items()
    )

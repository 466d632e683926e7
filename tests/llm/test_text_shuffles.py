"""Tests that operators avoid unnecessary shuffles of document text."""

import re

from cardloom.llm.quality_rules import clean_documents
from cardloom.llm.sharding import assign_shards
from cardloom.llm.simhash import drop_near_duplicates
from cardloom.sources.scratch import store
from tests.llm.corpus import documents, generate_text

ROWS = [(doc_id, generate_text(doc_id, 30), "a") for doc_id in range(5)]


def find_text_shuffles(df, capsys):
    """Count Exchange nodes that carry text as a column, in a row struct or in a first() aggregate."""
    df.explain("formatted")
    return len(
        re.findall(
            r"\) Exchange\nInput .*\b(?:text|row|first)#", capsys.readouterr().out
        )
    )


def test_clean_documents_does_not_shuffle_text(spark, capsys):
    assert (
        find_text_shuffles(clean_documents(store(documents(spark, ROWS))), capsys) == 0
    )


def test_drop_near_duplicates_shuffles_text_once(spark, as_if_large, capsys):
    assert (
        find_text_shuffles(drop_near_duplicates(store(documents(spark, ROWS))), capsys)
        == 1
    )


def test_assign_shards_shuffles_text_once(spark, as_if_large, capsys):
    assert (
        find_text_shuffles(assign_shards(store(documents(spark, ROWS)), 2), capsys) == 1
    )

"""Token counts per document and per section, using offset mapping to assign tokens to sections.

Tokenizing sections separately gives different tokens than a model sees, because tokens can span section boundaries.
Each document is therefore encoded once in full, and its tokens' character spans are interval-joined to the sections.
The join runs inside the encoding task, so tokens are never shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    substr,
    transform,
)

from cardloom.llm.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_runs,
)
from cardloom.llm.documents import bind_value, extract_matches
from cardloom.operators.tasks import Batches, map_batches

# Splits text into pieces before byte-level BPE merging. The regex engine's stack is limited to a million entries,
# so longer whitespace runs are split into several pieces.
PRETOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,900000}(?!\S)|\s+"""
# How to assign a token that overlaps several sections. "most" picks the largest overlap, or the first section on a tie.
CROSSING_RULES = ("most", "first", "last")

_CHARACTERS_PER_BATCH = 1 << 18
_LEAD_PATTERN = r"(?s)^.*?(?:[.!?]\s+|\n+|\z)"
_PARAGRAPH_PATTERN = r"[^\n]+\n*|\n+"
_RESULT_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_crossing bigint, n_unassigned bigint, "
    "sections array<struct<name: string, start: bigint, stop: bigint, n_tokens: bigint>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: the merge rank of each token's bytes and the pre-tokenizer pattern."""

    ranks: dict[bytes, int]
    pattern: str = PRETOKENIZER_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = PRETOKENIZER_PATTERN) -> Vocabulary:
        """Load a local ``.tiktoken`` rank file. Executors receive its contents and do not need a copy of the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def split_lead_and_paragraphs(text: Column | str = "text") -> Column:
    """Split the whole text into sections: the first sentence as 'lead' and each remaining line as 'paragraph'."""

    def build_sections(lead_length: Column) -> Column:
        lines = extract_matches(substr(text, lead_length + 1), _PARAGRAPH_PATTERN)
        paragraphs = transform(
            lines, lambda line: _section("paragraph", F.length(line))
        )
        return array_prepend(paragraphs, _section("lead", lead_length))

    return bind_value(F.length(regexp_extract(text, _LEAD_PATTERN, 0)), build_sections)


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate columns, appending ``separator`` to each non-null value. Return the text and one section per column."""
    parts = [coalesce(concat(field, lit(separator)), lit("")) for field in fields]
    return concat(*parts), array(
        *(_section(field, F.length(part)) for field, part in zip(fields, parts))
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, sections: Column, rule: str = "most"
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, and ``sections`` with their character spans and ``n_tokens``.

    ``sections`` is an array of (``name``, ``length`` in characters), contiguous from the start of the text.
    ``n_crossing`` counts tokens that overlap several sections; ``rule`` assigns each to one of them. ``n_unassigned``
    counts tokens after the last section, so it and the per-section counts sum to ``n_tokens``.

    Null and empty texts have no tokens, and special token strings are encoded as ordinary text. A null array means no
    sections, a null or negative length is treated as 0, and sections are clipped to the text. Each row is counted
    independently, without deduplication or truncation. Other columns are ignored; empty input gives an empty result.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"rule must be one of {CROSSING_RULES}, not {rule!r}")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern)
    )

    def count_batch_tokens(batches: Batches) -> Batches:
        encoder = None
        for batch in batches:
            encoder = encoder or _TokenSpanEncoder(*broadcast_vocab.value)
            for chunk in chunk_by_size(
                pc.utf8_length(batch["text"]).to_numpy(), _CHARACTERS_PER_BATCH
            ):
                yield _assign_tokens_to_sections(batch[chunk], encoder, rule)

    typed_sections = sections.cast("array<struct<name: string, length: bigint>>")
    inputs = docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")),
        coalesce(typed_sections, array()),
    )
    return map_batches(
        inputs.toDF("doc_id", "text", "sections"), count_batch_tokens, _RESULT_SCHEMA
    )


def _section(name: str, length: Column) -> Column:
    return struct(lit(name).alias("name"), length.alias("length"))


class _TokenSpanEncoder:
    """Tokenizes texts and maps each token to its character span."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        token_ids = np.fromiter(ranks.values(), np.int64)
        byte_lengths = np.fromiter(map(len, ranks), np.int64)
        is_continuation = np.frombuffer(b"".join(ranks) + b"\0", np.uint8) >> 6 == 0b10
        self._begun = np.bincount(
            np.repeat(token_ids, byte_lengths)[~is_continuation[:-1]],
            minlength=token_ids.max() + 1,
        )
        # A token that starts with a UTF-8 continuation byte also overlaps a character begun by an earlier token.
        self._touched = self._begun.copy()
        self._touched[token_ids] += is_continuation[
            lengths_to_offsets(byte_lengths)[:-1]
        ]

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token count of each text, and every token's start and stop offsets in the concatenated texts."""
        encoded = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        token_ids = np.concatenate(encoded).astype(np.int64)
        stops = np.cumsum(self._begun[token_ids])
        return (
            np.fromiter(map(len, encoded), np.int64),
            stops - self._touched[token_ids],
            stops,
        )


def _assign_tokens_to_sections(
    batch: pa.RecordBatch, encoder: _TokenSpanEncoder, rule: str
) -> pa.RecordBatch:
    n_tokens, token_starts, token_stops = encoder.spans(batch["text"].to_pylist())
    text_lengths = pc.utf8_length(batch["text"]).to_numpy()
    names, lengths = batch["sections"].flatten().flatten()
    list_offsets = lengths_to_offsets(batch["sections"].value_lengths().to_numpy())
    doc_idx = np.repeat(np.arange(len(batch)), np.diff(list_offsets))
    bounds = lengths_to_offsets(
        lengths.fill_null(0).to_numpy().clip(0, text_lengths[doc_idx])
    )
    starts, stops = np.minimum(
        [bounds[:-1], bounds[1:]] - bounds[list_offsets[doc_idx]], text_lengths[doc_idx]
    )
    abs_starts, abs_stops = [starts, stops] + lengths_to_offsets(text_lengths)[doc_idx]

    # Both sides are sorted, so the tokens overlapping a section form a contiguous range. Pairs are ordered by token.
    first_tokens = np.searchsorted(token_stops, abs_starts, "right")
    num_overlapping = np.where(
        abs_starts < abs_stops,
        np.searchsorted(token_starts, abs_stops, "left") - first_tokens,
        0,
    )
    token_idx = concat_ranges(first_tokens, num_overlapping)
    section_idx = np.repeat(np.arange(len(abs_starts)), num_overlapping)
    is_crossing = np.bincount(token_idx)[token_idx] > 1
    token_idx = token_idx[is_crossing]
    section_idx = section_idx[is_crossing]

    overlap = np.minimum(token_stops[token_idx], abs_stops[section_idx]) - np.maximum(
        token_starts[token_idx], abs_starts[section_idx]
    )
    order = np.lexsort(
        (
            section_idx,
            {"most": -overlap, "first": section_idx, "last": -section_idx}[rule],
            token_idx,
        )
    )
    selected_pairs = order[find_runs(token_idx[order])[0]]
    counts = num_overlapping - np.bincount(
        np.delete(section_idx, selected_pairs), minlength=len(abs_starts)
    )
    section_structs = pa.StructArray.from_arrays(
        [names, starts, stops, counts], ["name", "start", "stop", "n_tokens"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            "n_crossing": np.bincount(
                doc_idx[section_idx[selected_pairs]], minlength=len(batch)
            ),
            "n_unassigned": n_tokens
            - np.diff(lengths_to_offsets(counts)[list_offsets]),
            "sections": pa.ListArray.from_arrays(list_offsets, section_structs),
        }
    )

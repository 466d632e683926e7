"""Detect and remove benchmark contamination in training documents using only DataFrame operations.

The hashes of the benchmark's word n-grams are broadcast as a set. Each document n-gram is checked against the set
during the scan, and only the few candidates that pass are compared word for word.

An n-gram is ``width`` consecutive words of an item; a shorter item with at least one word is a single n-gram.
Null and empty texts have no words and never match, and an empty benchmark matches nothing. An item with a null id
still matches but is omitted from ``item_ids``. Duplicate items count once. Duplicate documents and documents with
a null id are each evaluated on their own text, without truncation. Extra columns are never inspected, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cardloom.llm.documents import (
    ascii_lower,
    bind_value,
    count_matches,
    covered_length,
    document_key,
    extract_matches,
    merge_spans,
    evaluate_once,
    packed,
    flatten_row,
)
from cardloom.sources.scratch import store

DEFAULT_NGRAM_SIZE = 10
# Fall back from a broadcast join to a shuffle join when the benchmark's n-grams or hashes exceed this size.
MAX_BROADCAST_BYTES = 128 << 20

# All non-alphanumeric ASCII characters separate words. Java regexes match an explicit list faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_ROW_BYTES, _WORD_BYTES = 48, 16


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, width: int = DEFAULT_NGRAM_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` (word offsets) and ``item_ids`` per document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Item ids are returned as sorted strings.
    """
    word_counts = docs.select(
        document_key().alias("key"), count_matches("text", _WORD).alias("n_words")
    )
    spans = coalesce("spans", array())
    return word_counts.join(
        _find_overlaps(docs, benchmark, width), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        covered_length(spans).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = DEFAULT_NGRAM_SIZE
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark n-gram."""
    return flatten_row(
        packed(docs, key=document_key()).join(
            _find_overlaps(docs, benchmark, width), "key", "left_anti"
        )
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = DEFAULT_NGRAM_SIZE
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, keeping all rows of ``docs``."""
    joined = packed(docs, key=document_key()).join(
        _find_overlaps(docs, benchmark, width), "key", "left"
    )
    text, spans = col("row.text"), col("spans")

    def remove_spans(tokens: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], F.size(tokens))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(tokens, start + 1, stop - start),
            )
        )

    prefix = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    clean_tokens = bind_value(
        extract_matches(text, f"{_WORD}[{_SEPARATORS}]*"), remove_spans
    )
    return flatten_row(
        joined,
        text=when(spans.isNull(), text).otherwise(concat_ws("", prefix, clean_tokens)),
    )


def _find_overlaps(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Return the ``key``, matched ``spans`` and ``item_ids`` of each contaminated document."""
    words = evaluate_once(extract_matches(ascii_lower("text"), _WORD)).alias("words")
    items = benchmark.select(col("item_id").cast("string"), words)
    item_ngrams = store(
        _explode_ngrams(items, "item_id", array(least(F.size("words"), lit(width))))
        .drop("start")
        .distinct()
    )
    length = F.size("window")
    row_bytes = (
        _ROW_BYTES
        + _WORD_BYTES * length
        + octet_length(concat_ws("", "item_id", "window"))
    )
    ngram_count, total_bytes, lengths = item_ngrams.agg(
        count("*"), F.sum(row_bytes), collect_set(length)
    ).first()

    doc_ngrams = _explode_ngrams(
        docs.select(document_key().alias("key"), words), "key", lit(lengths or [width])
    )
    hashes = _broadcast_if_small(
        item_ngrams.select(xxhash64("window").alias("hash")), ngram_count * _ROW_BYTES
    )
    candidates = doc_ngrams.join(hashes, xxhash64("window") == col("hash"), "left_semi")
    hits = candidates.join(_broadcast_if_small(item_ngrams, total_bytes or 0), "window")

    span = struct("start", (col("start") + length).alias("stop"))
    doc_hits = hits.groupBy("key").agg(
        collect_set(span).alias("hits"), collect_set("item_id").alias("item_ids")
    )
    spans = merge_spans(col("hits.start"), col("hits.stop"))
    return store(
        doc_hits.select(
            "key", spans.alias("spans"), sort_array("item_ids").alias("item_ids")
        )
    )


def _explode_ngrams(df: DataFrame, label: str, lengths: Column) -> DataFrame:
    """Explode ``words`` into one row per n-gram for each of ``lengths``, with its word offset as ``start``."""
    by_length = df.select(label, "words", explode(lengths).alias("length"))
    starts = by_length.select("*", posexplode("words").alias("start", "word")).filter(
        "start + length <= size(words)"
    )
    return starts.selectExpr(
        label, "start", "slice(words, start + 1, length) AS window"
    )


def _broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    return broadcast(df) if size <= MAX_BROADCAST_BYTES else df.hint("merge")

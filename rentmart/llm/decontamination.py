"""Detect benchmark contamination in training documents and remove the spans or the documents.

Text is tokenized into words by lowercasing A-Z and splitting on non-alphanumeric ASCII characters.
Each benchmark item is expanded into word n-grams; an item shorter than n words forms one n-gram.
The n-grams are broadcast and probed at every position of every document, so only matches are
shuffled. Everything runs as built-in column expressions.

For all functions in this module: null or empty documents and items have no words and never match;
texts are scanned in full; duplicate rows and rows with a null id are processed like any other; an
item with a null id can match but is omitted from ``item_ids``; an empty benchmark matches nothing.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentmart.llm.documents import document_key, get_unused_column_name, text_or_empty
from rentmart.operators.frames import union_by_name
from rentmart.runtime.scratch import materialize

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BROADCAST_THRESHOLD_BYTES = 128 * 1024 * 1024

_SEPARATOR_CHARS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# List characters individually: Java uses a lookup table for these but checks ranges sequentially.
_ESCAPED_SEPARATORS = "".join(
    rf"\x{ord(character):02X}" for character in _SEPARATOR_CHARS
)
_WORD_PATTERN = f"[^{_ESCAPED_SEPARATORS}]+"
_WORDS_PER_MATCH = 64
# Splitting allocates an object per space, which costs at most a few MB for text up to this size.
_SPLIT_BYTES = 64 * 1024
_ANCHOR_WORDS = 4
_BYTES_PER_ENTRY = 64


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Materialize one row per document containing a benchmark (``item_id``, ``text``) n-gram.

    Each row has the document's ``key``, ``n_words``, ``n_hit`` (words covered by any match), the
    sorted ``item_ids``, and ``spans``: the 1-based ``first`` and ``last`` position of each run of
    matched words. The n-grams' size is estimated before broadcasting. If it exceeds
    ``broadcast_bytes``, they are hashed into shards of about that size, with one scan per shard.
    """
    ngrams_df = materialize(
        _build_benchmark_ngrams(benchmark_df, ngram_size), "benchmark-windows"
    )
    entry_bytes = (
        F.octet_length(F.concat_ws(",", "phrase", "item_ids")) + _BYTES_PER_ENTRY
    )
    total_bytes, min_length = ngrams_df.agg(F.sum(entry_bytes), F.min("length")).first()
    num_shards = math.ceil((total_bytes or 1) / broadcast_bytes)
    short_anchor_size = min(min_length or _ANCHOR_WORDS, _ANCHOR_WORDS)
    shard_id = F.pmod(F.xxhash64("phrase"), F.lit(num_shards))
    matches_df = union_by_name(
        materialize(
            _find_matches(
                docs_df, ngrams_df.filter(shard_id == shard), short_anchor_size
            ),
            "hits",
        )
        for shard in range(num_shards)
    )
    return materialize(_aggregate_by_document(matches_df), "overlaps")


def with_contamination(
    docs_df: DataFrame,
    overlaps_df: DataFrame,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Add or replace the ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` columns.

    A document is contaminated if it has matches covering at least ``threshold_percent`` of its
    words, and at least one word.
    """
    counted_df = docs_df.withColumn("n_words", _count_words().cast("long"))
    joined_df, overlap_col = _with_overlap(counted_df, overlaps_df)
    new_columns = {
        "n_hit": F.zeroifnull(F.col(overlap_col)["n_hit"]),
        "item_ids": F.coalesce(F.col(overlap_col)["item_ids"], F.array()),
    }
    metrics_df = joined_df.withColumns(new_columns).drop(overlap_col)
    return metrics_df.withColumn("contaminated", _is_contaminated(threshold_percent))


def drop_contaminated(
    docs_df: DataFrame,
    overlaps_df: DataFrame,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged."""
    key_col = get_unused_column_name(docs_df, "key")
    contaminated_df = overlaps_df.filter(_is_contaminated(threshold_percent)).select(
        F.col("key").alias(key_col)
    )
    return docs_df.join(contaminated_df, document_key() == F.col(key_col), "left_anti")


def remove_spans(docs_df: DataFrame, overlaps_df: DataFrame) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    joined_df, overlap_col = _with_overlap(docs_df, overlaps_df)
    spans = F.col(overlap_col)["spans"]

    def concat_unmatched(tokens: Column) -> Column:
        def concat_between(prev_end: Column, next_start: Column) -> Column:
            positions = F.sequence(prev_end + 1, next_start - 1)
            return F.concat_ws("", F.transform(positions, lambda i: tokens[i]))

        span_ends = F.array_prepend(spans["last"], -1)
        span_starts = F.array_append(spans["first"], F.size(tokens))
        return F.substr(
            F.concat_ws("", F.zip_with(span_ends, span_starts, concat_between)),
            F.lit(2),
        )

    # Prepend a separator so that token n is word n. An empty token follows the last word.
    raw_tokens = F.split(
        F.concat(F.lit(" "), "text"),
        f"(?<=[{_ESCAPED_SEPARATORS}])(?=[^{_ESCAPED_SEPARATORS}])",
    )
    cleaned_text = F.transform(
        F.array(F.array_append(raw_tokens, "")), concat_unmatched
    )[0]
    text = F.when(spans.isNull(), F.col("text")).otherwise(cleaned_text)
    return joined_df.withColumn("text", text).drop(overlap_col)


def _words() -> Column:
    # Lowercase and map separators to spaces in one pass; splitting on a space needs no regex.
    spaces = " " * len(_SEPARATOR_CHARS)
    normalized = F.translate(
        text_or_empty(), ascii_uppercase + _SEPARATOR_CHARS, ascii_lowercase + spaces
    )
    is_short = F.octet_length(text_or_empty()) <= _SPLIT_BYTES
    return (
        F.when(is_short, F.array_remove(F.split(normalized, " "), ""))
        .otherwise(F.regexp_extract_all(normalized, F.lit("[^ ]+"), 0))
        .alias("words")
    )


def _count_words() -> Column:
    """Count words, matching them in chunks because Spark copies every regex match."""
    chunk_pattern = (
        f"(?:{_WORD_PATTERN}[{_ESCAPED_SEPARATORS}]*){{1,{_WORDS_PER_MATCH}}}+"
    )
    chunks = F.regexp_extract_all(text_or_empty(), F.lit(chunk_pattern), 0)
    last_chunk_size = F.regexp_count(
        F.try_element_at(chunks, F.lit(-1)), F.lit(_WORD_PATTERN)
    )
    return F.zeroifnull((F.size(chunks) - 1) * _WORDS_PER_MATCH + last_chunk_size)


def _explode_positions(max_position: Column) -> Column:
    """Generate one row per position from 1 to ``max_position``."""
    return F.explode(
        F.when(max_position > 0, F.sequence(F.lit(1), max_position))
    ).alias("first")


def _get_words_from(start: Column, count: int) -> list[Column]:
    """Return ``count`` elements of ``words`` from 1-based ``start``, with nulls past the end."""
    return [F.get("words", start + (offset - 1)) for offset in range(count)]


def _build_benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    num_words = F.size("words")
    last_start = F.when(num_words > 0, F.greatest(num_words - ngram_size + 1, F.lit(1)))
    return (
        benchmark_df.select(F.col("item_id").cast("string"), _words())
        .select("*", _explode_positions(last_start))
        .groupBy(
            F.concat_ws(" ", *_get_words_from(F.col("first"), ngram_size)).alias(
                "phrase"
            ),
            F.least(num_words, F.lit(ngram_size)).alias("length"),
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _hash_anchor(start: Column, count: int) -> Column:
    return F.xxhash64(*_get_words_from(start, count))


def _find_candidates(
    docs_df: DataFrame, ngrams_df: DataFrame, short_anchor_size: int
) -> DataFrame:
    """Find document positions that match an n-gram's anchor, each with that n-gram's ``length``.

    An *anchor* is a hash of an n-gram's first few words. Shorter n-grams use ``short_anchor_size``
    words instead, so a one-word item does not make the other anchors match everywhere.
    """
    short_anchor = F.when(
        F.col("length") < _ANCHOR_WORDS, _hash_anchor(F.lit(1), short_anchor_size)
    )
    anchors_df = (
        ngrams_df.select(F.split("phrase", " ").alias("words"), "length")
        .select(
            short_anchor.otherwise(_hash_anchor(F.lit(1), _ANCHOR_WORDS)).alias(
                "anchor"
            ),
            "length",
        )
        .distinct()
    )
    probe_key = _hash_anchor(F.col("first"), _ANCHOR_WORDS)
    if short_anchor_size < _ANCHOR_WORDS:
        probe_key = F.explode(
            F.array(probe_key, _hash_anchor(F.col("first"), short_anchor_size))
        )
    # Use a generator so the key and words are evaluated once per document, not per position.
    return (
        docs_df.select(
            F.inline(F.array(F.struct(document_key().alias("key"), _words())))
        )
        .select("*", _explode_positions(F.size("words") - short_anchor_size + 1))
        .withColumn("anchor", probe_key)
        .join(F.broadcast(anchors_df), "anchor")
    )


def _find_matches(
    docs_df: DataFrame, ngrams_df: DataFrame, short_anchor_size: int
) -> DataFrame:
    """Filter candidates to exact n-gram matches. Each occurrence appears once or twice."""
    return (
        _find_candidates(docs_df, ngrams_df, short_anchor_size)
        .withColumn(
            "phrase",
            F.concat_ws(" ", F.slice("words", F.col("first"), F.col("length"))),
        )
        .join(F.broadcast(ngrams_df), ["phrase", "length"])
        .selectExpr(
            "key",
            "size(words) AS n_words",
            "first",
            "first + length - 1 AS last",
            "item_ids",
        )
    )


def _aggregate_by_document(matches_df: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("key").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    )
    return (
        matches_df.withColumn("opens_span", F.col("first") > prev_max_end + 1)
        .withColumn("span", F.count_if("opens_span").over(doc_window))
        .groupBy("key", "n_words", "span")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            merged_item_ids.alias("item_ids"),
        )
        .groupBy("key", "n_words")
        .agg(
            F.sum(F.col("last") - F.col("first") + 1).alias("n_hit"),
            merged_item_ids.alias("item_ids"),
            F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"),
        )
    )


def _with_overlap(docs_df: DataFrame, overlaps_df: DataFrame) -> tuple[DataFrame, str]:
    """Left join overlaps as a nullable struct column; return the DataFrame and the column name."""
    key_col = get_unused_column_name(docs_df, "key")
    overlap_col = get_unused_column_name(docs_df, "overlap")
    overlap = F.struct("n_hit", "item_ids", "spans").alias(overlap_col)
    lookup_df = overlaps_df.select(F.col("key").alias(key_col), overlap)
    return (
        docs_df.withColumn(key_col, document_key())
        .join(lookup_df, key_col, "left")
        .drop(key_col),
        overlap_col,
    )


def _is_contaminated(threshold_percent: int) -> Column:
    num_matched = F.col("n_hit")
    return (num_matched > 0) & (
        100 * num_matched >= threshold_percent * F.col("n_words").cast("long")
    )

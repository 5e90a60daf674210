"""A splittable multiline CSV parser that processes file splits in parallel.

Outside quotes, a comma ends a cell and CR, LF or EOF ends a record; empty lines are skipped. A
quote starts a quoted section only as the first character of a cell. Within that section, a doubled
quote is an escaped quote, and a lone quote or EOF ends it. No other characters are special.

Spark's built-in reader needs one task per multiline file, because a task that starts mid-file
cannot tell whether it is inside quotes. This parser first scans each split for its effect on the
quote state, which determines every split's starting state. It then concatenates lines into chunks
within each split, and shuffles only the fragments of records that cross split boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentmart.runtime.shipping import ship_package

# A record must fit in a task's memory. Anything over this limit is treated as an unclosed quote
# and fails the read, regardless of split boundaries.
LONGEST_RECORD_BYTES = 256 * 1024**2

_UNCLOSED_QUOTE_MESSAGE = "a quote is never closed in "
_QUOTED_CONTENT_PATTERN = '(?:[^"]+|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\r\n]*'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_QUOTED_CELL_PATTERN = f'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)'
# Matches input made up only of plain text, literal mid-cell quotes and closed quoted sections.
_BALANCED_QUOTES_PATTERN = rf'^(?:[^"]+|(?<=[^,\r\n])"|"{_QUOTED_CONTENT_PATTERN}")*+\z'

# Whether a line ends inside quotes when it starts outside them (opens) or inside them (stays).
_OPENS_QUOTE_SQL = (
    f"""contains(line, '"') AND line NOT RLIKE r'{_BALANCED_QUOTES_PATTERN}' AS opens"""
)
_STAYS_IN_QUOTE_SQL = f"""NOT contains(line, '"') OR concat('"', line) NOT RLIKE r'{_BALANCED_QUOTES_PATTERN}' AS stays"""
_RECORDS_SQL = rf"""CASE
    WHEN contains(text, '\r') OR contains(text, '\n') THEN regexp_extract_all(text, r'{_RECORD_PATTERN}', 0)
    WHEN text != '' THEN array(text)
END"""
_CELLS_SQL = f"""IF(
    contains(record, '"'),
    transform(
        regexp_extract_all(concat(',', record), r',({_CELL_PATTERN})'),
        cell -> IF(
            startswith(cell, '"'),
            replace(regexp_extract(cell, r'{_QUOTED_CELL_PATTERN}', 1), '""', '"')
                || regexp_extract(cell, r'{_QUOTED_CELL_PATTERN}', 2),
            cell)),
    split(record, ','))"""

_SPLIT_KEYS = ["file", "split_start", "split_length"]
_CHUNK_SCHEMA = (
    "file string, split_start long, run long, text binary, continues boolean, is_open boolean,"
    " is_piece boolean"
)


def read_records(
    spark: SparkSession,
    files: Mapping[str, int],
    separator: str = "\n",
    is_terminated: bool = True,
) -> DataFrame:
    """Return the ``file``, ``place``, text (``record``) and ``cells`` of each non-header record.

    Empty cells are null, and ``place`` is the sort key within a file. ``files`` maps path to size.
    Files can be split at ``separator`` (LF or CR); ``is_terminated`` is true if they end with it.
    """
    ship_package(spark)
    lines_df = spark.read.text(list(files), lineSep=separator).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_block_length AS split_length",
        "_metadata.file_block_length < _metadata.file_size AS is_split",
        f"concat(value, char({ord(separator)})) AS line",
    )
    if max(files.values()) > _min_split_bytes(spark):
        chunks_df = _build_chunks_across_splits(lines_df)
    else:
        chunks_df = _build_chunks_within_splits(
            lines_df.selectExpr("*", "CAST(NULL AS boolean) AS begins_inside")
        )
    # A quoted cell that is still open at EOF keeps the final line ending, if the file has one.
    line_ending_length = r"IF(substr(text, -2) = CAST('\r\n' AS binary), 2, 1)"
    text_sql = f"substr(text, 1, length(text) - IF(is_open, {int(not is_terminated)}, {line_ending_length}))"
    return (
        chunks_df.withColumn("text", F.expr(text_sql).cast("string"))
        .selectExpr(
            "file",
            "split_start",
            "run",
            f"posexplode({_RECORDS_SQL}) AS (number, record)",
        )
        .filter("split_start + run + number > 0")
        # Emit the cells through a generator so that downstream filters do not each reparse them.
        .selectExpr(
            "file",
            "struct(split_start, run, number) AS place",
            "record",
            f"explode(array(transform({_CELLS_SQL}, cell -> IF(cell = '', NULL, cell)))) AS cells",
        )
    )


def _min_split_bytes(spark: SparkSession) -> int:
    """Return the size up to which files are never split and so need no quote-state scan."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def _build_chunks_across_splits(lines_df: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per split, the same cardinality as Spark's own split list.
    splits_df = _compute_split_quote_states(lines_df)
    complete_df = _build_chunks_within_splits(
        lines_df.join(F.broadcast(splits_df), _SPLIT_KEYS, "left")
    ).filter("NOT is_piece")
    fragment_splits_df = F.broadcast(splits_df.filter("begins_inside OR ends_inside"))
    fragments_df = _build_chunks_within_splits(
        lines_df.join(fragment_splits_df, _SPLIT_KEYS)
    ).filter("is_piece")
    return complete_df.drop("continues", "is_piece").unionByName(
        _merge_fragments(fragments_df)
    )


def _compute_split_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute ``begins_inside`` and ``ends_inside`` for each split of a multi-split file.

    Each line, and likewise each split, preserves, flips or unconditionally sets the quote state.
    The cumulative state is the last value set, inverted once for each subsequent flip.
    """
    file_window = Window.partitionBy("file").orderBy("split_start")
    is_flipped = F.count_if(F.expr("opens AND NOT stays")).over(file_window) % 2 == 1
    last_set_state = F.last(
        F.expr("IF(opens = stays, opens != is_flipped, NULL)"), True
    ).over(file_window)
    return (
        lines_df.filter("is_split")
        .selectExpr(
            *_SPLIT_KEYS,
            "monotonically_increasing_id() AS place",
            _OPENS_QUOTE_SQL,
            _STAYS_IN_QUOTE_SQL,
        )
        .groupBy(*_SPLIT_KEYS)
        .agg(
            F.expr("max(IF(opens = stays, struct(place, opens), NULL)) AS setter"),
            F.expr("collect_list(IF(opens AND NOT stays, place, NULL)) AS flips"),
        )
        .withColumn(
            "flips",
            F.expr("size(filter(flips, at -> at > nvl(setter.place, -1))) % 2 = 1"),
        )
        .selectExpr(
            *_SPLIT_KEYS,
            "nvl(setter.opens, false) != flips AS opens",
            "nvl(setter.opens, true) != flips AS stays",
        )
        .withColumn("is_flipped", is_flipped)
        .withColumn(
            "ends_inside", F.nvl(last_set_state, F.lit(False)) != F.col("is_flipped")
        )
        .select(
            *_SPLIT_KEYS,
            "ends_inside",
            F.lag("ends_inside", 1, False).over(file_window).alias("begins_inside"),
        )
    )


def _build_chunks_within_splits(lines_df: DataFrame) -> DataFrame:
    """Build each split's chunks by concatenating lines separated by a quoted line break."""
    raise_error_sql = "raise_error('two scans made different splits of ' || file)"
    begins_inside_sql = (
        f"IF(is_split, nvl(begins_inside, {raise_error_sql}), NULL) AS begins_inside"
    )
    select_exprs = (
        "file",
        "split_start",
        begins_inside_sql,
        _OPENS_QUOTE_SQL,
        _STAYS_IN_QUOTE_SQL,
        "CAST(line AS binary) AS line",
    )
    join_lines = partial(_join_lines, longest=LONGEST_RECORD_BYTES)
    return lines_df.selectExpr(*select_exprs).mapInArrow(join_lines, _CHUNK_SCHEMA)


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble chunks that cross split boundaries. Each split has at most two fragments."""
    file_window = Window.partitionBy("file").orderBy("split_start", "run")
    chunk_start = F.max(F.expr("IF(continues, NULL, struct(split_start, run))")).over(
        file_window
    )
    chunk_bytes = F.sum(F.length("text")).over(Window.partitionBy("file", "first"))
    unclosed_quote_error = F.raise_error(
        F.concat(F.lit(_UNCLOSED_QUOTE_MESSAGE), "file")
    )
    return (
        fragments_df.withColumn("first", chunk_start)
        .withColumn(
            "text",
            F.when(chunk_bytes > LONGEST_RECORD_BYTES, unclosed_quote_error).otherwise(
                F.col("text")
            ),
        )
        .groupBy("file", "first")
        .agg(
            F.expr("listagg(text) WITHIN GROUP (ORDER BY split_start) AS text"),
            F.max_by("is_open", "split_start").alias("is_open"),
        )
        .select("file", "first.*", "text", "is_open")
    )


def _join_lines(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for split_key, group in groupby(_slice_batches_by_split(batches), itemgetter(0)):
        yield from _iter_split_chunks(
            *split_key, (batch for _, batch in group), longest
        )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends for name in ("file", "split_start")
        )
        for start, end in pairwise([0, *np.union1d(*run_ends).tolist()]):
            yield tuple(column[start].as_py() for column in batch.columns[:3]), batch[
                start:end
            ]


def _iter_split_chunks(
    file: str,
    split_start: int,
    begins_inside: bool | None,
    batches: Iterator[pa.RecordBatch],
    longest: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a split's chunks. ``begins_inside`` is ``None`` for an unsplit file (no fragments)."""

    def build_chunk_batch(
        lines: pa.Array, end_offsets: Sequence[int], is_open: bool
    ) -> pa.RecordBatch:
        chunk_indices = emitted_count + np.arange(len(end_offsets))
        is_continuation = (chunk_indices == 0) & bool(begins_inside)
        lines_by_chunk = pa.ListArray.from_arrays(np.append(0, end_offsets), lines)
        return pa.record_batch(
            {
                "file": pa.repeat(file, len(end_offsets)),
                "split_start": pa.repeat(split_start, len(end_offsets)),
                "run": chunk_indices,
                "text": pc.binary_join(lines_by_chunk, pa.scalar(b"", lines.type)),
                "continues": is_continuation,
                "is_open": pa.repeat(is_open, len(end_offsets)),
                "is_piece": is_continuation | (is_open and begins_inside is not None),
            }
        )

    emitted_count, in_quotes, buffer = 0, bool(begins_inside), []
    for batch in batches:
        ends_in_quotes = _compute_line_quote_states(
            in_quotes, np.asarray(batch["opens"]), np.asarray(batch["stays"])
        )
        in_quotes, lines = ends_in_quotes[-1], batch["line"]
        end_offsets = np.flatnonzero(~ends_in_quotes) + 1
        if len(end_offsets):
            yield build_chunk_batch(
                pa.concat_arrays([*buffer, lines]),
                end_offsets + sum(map(len, buffer)),
                False,
            )
            emitted_count, buffer, lines = (
                emitted_count + len(end_offsets),
                [],
                lines[end_offsets[-1] :],
            )
        buffer.append(lines)
        if sum(array.nbytes for array in buffer) > longest:
            raise ValueError(_UNCLOSED_QUOTE_MESSAGE + file)
    if in_quotes:
        yield build_chunk_batch(pa.concat_arrays(buffer), [sum(map(len, buffer))], True)


def _compute_line_quote_states(
    in_quotes: bool, opens: np.ndarray, stays: np.ndarray
) -> np.ndarray:
    """Return whether each line ends inside quotes."""
    opens = np.append(in_quotes, opens)
    stays = np.append(in_quotes, stays)
    is_flipped = np.logical_xor.accumulate(opens & ~stays)
    last_set_index = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(opens)), 0)
    )
    return ((opens ^ is_flipped)[last_set_index] ^ is_flipped)[1:]

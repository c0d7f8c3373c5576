"""Substring deduplication: remove passages that occur in an earlier document, by seed-and-extend.

1. Winnowing (Schleimer et al., 2003) selects the word n-gram with the minimum hash in every
   window of ``min_words`` words. Identical windows select the same n-gram, their *anchor*.
2. Anchors shared by several documents become seeds, which carry the flanking words on both sides.
3. Each seed is joined to the anchor's earliest seed, and the match is extended in both directions.
4. If extension stops at a mismatch, the seed may still match another earlier document. Its
   unmatched windows are reseeded at full length and joined again.
5. Overlapping matches are merged into maximal repeats.

Each seed is compared with only one other, so a passage in n documents costs n comparisons.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    lit,
    md5,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from jobloom.functions.text import evaluate_once
from jobloom.llm.batches import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    bucket_by_length,
    hash_windows,
)
from jobloom.llm.columns import (
    ASCII_WHITESPACE,
    join_findings,
    row_key,
    build_array,
    sanitise_text,
)
from jobloom.operators.balance import HotKeys
from jobloom.sources.storage import RollingCheckpoint, materialize

# Fraction of rows sampled to detect hot keys. Affects only the query plan, not the result.
_SAMPLE_FRACTION = 0.02


def find_repeats(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 6,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``repeats``, the maximal word spans that also occur in documents with smaller ids.

    A word is in such a span if it lies in a window of ``min_words`` words that occurs verbatim in a
    document with a smaller id. A span has ``start`` and exclusive ``end`` word offsets, and the id
    of a ``source`` document containing its first window. ``anchor_words`` affects only performance.

    Null, empty and short texts have no repeats. Matches within one text or between rows with the
    same id are ignored. Rows with a null id are excluded from matching.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    key = row_key(doc_id, text)
    texts = docs.filter(col(doc_id).isNotNull()).select(
        key.alias("row"),
        xxhash64(key).alias("row_hash"),
        sanitise_text(text).alias("text"),
    )
    checkpoint = RollingCheckpoint("repeats")
    anchors = checkpoint.store(_extract_anchors(texts, min_words, anchor_words))
    shared_anchors = checkpoint.store(_find_shared_anchors(anchors))
    seeds = checkpoint.store(
        _extract_seeds(texts.join(shared_anchors, "row_hash"), anchor_words)
    )
    extended = checkpoint.store(_extend_seeds(seeds, min_words, anchor_words))
    matches = _filter_long_matches(extended, min_words).union(
        _match_reseeded_windows(extended, min_words)
    )
    return join_findings(
        docs, key, checkpoint.store(_merge_matches(matches)), "repeats"
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 6,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Run ``find_repeats`` and remove the repeated words and their trailing whitespace.

    The remaining text keeps its formatting, and a null text stays null.
    """
    repeats = col("repeats")

    def drop_repeated_words(words: Column) -> Column:
        starts = concat(array(lit(0)), repeats["end"])
        ends = concat(repeats["start"], array(size(words)))
        unique_spans = zip_with(
            starts,
            ends,
            lambda start, end: build_array(end - start, lambda i: words[start + i]),
        )
        return array_join(flatten(unique_spans), "")

    word_pattern = lit(
        f"[{ASCII_WHITESPACE}]*[^{ASCII_WHITESPACE}]+[{ASCII_WHITESPACE}]*"
    )
    deduped_text = evaluate_once(
        regexp_extract_all(text, word_pattern, 0), drop_repeated_words
    )
    annotated = find_repeats(docs, min_words, anchor_words, doc_id, text)
    return annotated.withColumn(
        text, when(size(repeats) > 0, deduped_text).otherwise(col(text))
    )


def _extract_anchors(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return each ``anchor``, its word offset ``at``, and its windows' extent on either side."""

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices in bucket_by_length(batch["text"]):
                words = Words.of(batch["text"].take(row_indices))
                starts = words.window_starts(min_words)
                if not len(starts):
                    continue
                ngram_hashes = hash_windows(words.hashes(), anchor_words)
                windows = sliding_window_view(
                    ngram_hashes, min_words - anchor_words + 1
                )
                min_positions = starts + windows.argmin(axis=1)[starts]
                first = np.flatnonzero(np.diff(min_positions, prepend=-1))
                last = np.append(first[1:], len(min_positions)) - 1
                anchor_pos = min_positions[first]
                doc_idx = np.searchsorted(words.offsets, anchor_pos, "right") - 1
                yield pa.record_batch(
                    {
                        "row_hash": batch["row_hash"].take(row_indices[doc_idx]),
                        "anchor": ngram_hashes[anchor_pos].view(np.int64),
                        "at": (anchor_pos - words.offsets[doc_idx]).astype(np.int32),
                        "left": (anchor_pos - starts[first]).astype(np.int32),
                        "right": (
                            starts[last] + min_words - anchor_pos - anchor_words
                        ).astype(np.int32),
                    }
                )

    schema = "row_hash long, anchor long, at int, left int, right int"
    return texts.select("row_hash", "text").mapInArrow(winnow, schema)


def _join_key_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-key aggregates to every row, handling key skew.

    Cold keys use a window with a single shuffle. Aggregates for the few hot keys are broadcast to
    avoid shuffling their rows.
    """
    hot, cold = HotKeys.of(
        df.select(key).sample(_SAMPLE_FRACTION, seed=0), [key]
    ).split(df)
    hot_aggs = hot.groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    window_aggs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    return cold.withColumns(window_aggs).unionByName(hot.join(broadcast(hot_aggs), key))


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """For each ``row_hash``, collect the positions (``places``) of anchors shared with other rows."""
    with_hash_range = _join_key_aggregates(
        anchors, "anchor", low=F.min("row_hash"), high=F.max("row_hash")
    )
    shared = with_hash_range.filter(col("low") != col("high"))
    positions = collect_set(struct("at", "left", "right"))
    return shared.groupBy("row_hash").agg(sort_array(positions).alias("places"))


def _extract_seeds(texts: DataFrame, anchor_words: int) -> DataFrame:
    """Return shared anchors with ``before`` and ``after`` flanks, each ordered nearest word first."""

    def build_seed_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices in bucket_by_length(batch["text"]):
                yield _build_seed_batch(batch.take(row_indices), anchor_words)

    seed_ddl = "anchor long, at int, left int, right int, before string, after string"
    return texts.mapInArrow(
        build_seed_batches,
        StructType([texts.schema["row"], *StructType.fromDDL(seed_ddl)]),
    )


def _build_seed_batch(batch: pa.RecordBatch, anchor_words: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    position_columns = [
        pc.list_parent_indices(batch["places"]),
        *batch["places"].flatten().flatten(),
    ]
    doc_idx, anchor_pos, left, right = (
        column.to_numpy() for column in position_columns
    )
    # Rows whose hashes collide also get each other's positions, which is harmless if in bounds.
    in_bounds = anchor_pos + anchor_words + right <= np.diff(words.offsets)[doc_idx]
    doc_idx = doc_idx[in_bounds]
    anchor_pos = anchor_pos[in_bounds]
    left = left[in_bounds]
    right = right[in_bounds]
    start = words.offsets[doc_idx] + anchor_pos

    def build_flanks(positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        tokens = words.vocabulary.take(words.codes[positions])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), tokens), " "
        )

    return pa.record_batch(
        {
            "row": batch["row"].take(doc_idx),
            "anchor": hash_windows(words.hashes(), anchor_words)[start].view(np.int64),
            "at": anchor_pos,
            "left": left,
            "right": right,
            "before": build_flanks(-concat_ranges(1 - start, left), left),
            "after": build_flanks(concat_ranges(start + anchor_words, right), right),
        }
    )


def _flank_match_length(flank_col: str, length_col: str) -> Column:
    """Return the common prefix length, in words, of a seed's flank and the earliest seed's."""
    flank = col(flank_col)
    earliest_flank = col("earliest")[flank_col]
    word_matches = zip_with(
        split(flank, " "), split(earliest_flank, " "), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = array_position(word_matches, False).cast("int")
    return when(flank == earliest_flank, col(length_col)).otherwise(first_mismatch - 1)


def _extend_seeds(seeds: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Extend each seed against the earliest one, and reseed unmatched windows as ``regrown``."""
    earliest = F.min(struct("row.doc_id", "before", "after"))
    paired = _join_key_aggregates(
        seeds, "anchor", earliest=earliest, seeds=count("*")
    ).withColumns(
        {
            "to_left": _flank_match_length("before", "left"),
            "to_right": _flank_match_length("after", "right"),
        }
    )
    anchor_pos = col("at")
    matched_left = col("to_left")
    matched_right = col("to_right")
    flank_words = min_words - anchor_words

    def reseed_window(left_words: Column) -> Column:
        before = call_function("substring_index", col("before"), lit(" "), left_words)
        after = call_function(
            "substring_index", col("after"), lit(" "), flank_words - left_words
        )
        digest = unhex(md5(concat_ws("\n", before, "anchor", after)))
        return struct((anchor_pos - left_words).alias("start"), digest.alias("digest"))

    left_lengths = sequence(flank_words - col("right"), col("left"))
    unmatched = F.filter(
        left_lengths, lambda n: (n > matched_left) | (flank_words - n > matched_right)
    )
    # With only two seeds, no third document can contain the unmatched windows.
    return paired.select(
        "row",
        (anchor_pos - matched_left).alias("start"),
        (anchor_pos + anchor_words + matched_right).alias("end"),
        col("earliest.doc_id").alias("source"),
        when(col("seeds") > 2, transform(unmatched, reseed_window)).alias("regrown"),
    )


def _filter_long_matches(matches: DataFrame, min_words: int) -> DataFrame:
    is_long = col("end") - col("start") >= min_words
    duplicates = matches.filter(is_long & (col("source") < col("row.doc_id")))
    return duplicates.select("row", struct("start", "end", "source").alias("match"))


def _match_reseeded_windows(extended: DataFrame, min_words: int) -> DataFrame:
    seeds = materialize(extended.select("row", inline("regrown")), "regrown-seeds")
    paired = _join_key_aggregates(seeds, "digest", source=F.min("row.doc_id"))
    return _filter_long_matches(
        paired.withColumn("end", col("start") + min_words), min_words
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent matches.

    Each window belongs to only one match, so no match is nested in another.
    """

    def merge_spans(sorted_spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = (
                get(sorted_spans, index)["start"] > get(sorted_spans, index - 1)["end"]
            )
            return coalesce(has_gap, lit(True))

        first_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index))
        last_spans = F.filter(sorted_spans, lambda _, index: has_gap_before(index + 1))
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("end", last["end"]),
        )

    merged = evaluate_once(sort_array(collect_set("match")), merge_spans)
    return matches.groupBy("row").agg(merged.alias("found"))

"""Detect benchmark items in training documents, including lightly edited copies.

An item allowed k edits is split into k + 1 segments. By the pigeonhole principle, every match
contains at least one unchanged segment. Segments are looked up by hash, and only the words around
a hit are verified with Myers' bit-parallel edit distance (1999). There are no false negatives.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    collect_set,
    explode,
    md5,
    sort_array,
    split,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type

from jobloom.llm.batches import (
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    make_text_udf,
    hash_windows,
)
from jobloom.llm.columns import (
    join_findings,
    split_words,
    unique_column_name,
    sanitise_text,
)
from jobloom.llm.shipping import share
from jobloom.sources.storage import materialize

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    block_chars: int = 20_000_000,
    text: str = "text",
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items found in each document.

    ``items`` must have ``item_id`` and ``text`` columns. Texts are compared word by word, ignoring
    case and punctuation; in scripts without spaces, each character is a word. A document matches
    an item if it has a passage whose word-level edit distance is at most ``error_percent`` of the
    item's word count, rounded down. Each leak has the ``item_id``, the minimum ``distance``, and
    the ``start`` and exclusive ``end`` word offsets of the first passage at that distance.

    Items are broadcast in blocks of ``block_chars`` characters. The first block needs no shuffle,
    and each additional block costs another scan. Items with no words never match, nor do null or
    empty documents. Duplicate items are reported once.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and less than 100")
    id_type = to_arrow_type(items.schema["item_id"].dataType)

    def build_leaks_column(block: Sequence[Row]) -> Column:
        index = _ItemIndex(block, id_type, error_percent)
        broadcast_index = share(docs.sparkSession, index)
        leaks_udf = make_text_udf(
            lambda texts: broadcast_index.value.leaks(texts), index.result_type
        )
        return leaks_udf(sanitise_text(text))

    leak_columns = map(build_leaks_column, _iter_item_blocks(items, block_chars))
    first_block_leaks = next(leak_columns)
    join_key = unhex(md5(sanitise_text(text)))
    matches = None
    for block_leaks in leak_columns:
        block_matches = materialize(
            docs.select(join_key.alias("row"), explode(block_leaks).alias("leak")),
            "leaks",
        )
        matches = block_matches if matches is None else matches.union(block_matches)
    if matches is None:
        return docs.withColumn("leaks", sort_array(array_distinct(first_block_leaks)))

    findings = materialize(
        matches.groupBy("row").agg(collect_set("leak").alias("found")), "leaks"
    )
    extra_leaks_col = unique_column_name(docs, "more_leaks")
    leaks = sort_array(array_union(first_block_leaks, extra_leaks_col))
    return (
        join_findings(docs, join_key, findings, extra_leaks_col)
        .withColumn("leaks", leaks)
        .drop(extra_leaks_col)
    )


def add_long_line_items(items: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each line of at least ``min_words`` words as a separate item with the same id.

    This detects items that only partly survive boilerplate removal.
    """
    multiline_items = items.filter(col("text").contains("\n"))
    lines = multiline_items.select(
        "item_id", explode(split("text", "\n")).alias("text")
    )
    long_lines = lines.filter(F.size(split_words(col("text"))) >= min_words)
    return items.select("item_id", "text").union(long_lines)


def find_best_fuzzy_match(
    pattern: Sequence[int], text: Iterable[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best-matching substring of the text.

    Each column of the distance matrix is stored as two bit vectors, marking the rows with a
    positive and a negative vertical delta.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _iter_item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Yield the items in size-limited blocks. Always yields at least one block, possibly empty."""
    block, size = [], 0
    for item in items.select(
        "item_id", sanitise_text("text").alias("text")
    ).toLocalIterator():
        if block and size + len(item.text) > block_chars:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + 1
    yield block


def _tokenize_and_normalise(texts: pa.Array) -> Words:
    words = Words.of(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    lowercased = pc.utf8_lower(words.vocabulary)
    return words.respelled(
        pc.replace_substring_regex(lowercased, r"[^\p{L}\p{M}\p{N}]+", "")
    )


class _ItemIndex:
    """Search index for a block of items: their word hashes and their segments, sorted by hash."""

    def __init__(self, items: Sequence[Row], id_type: pa.DataType, error_percent: int):
        match_fields = [(name, pa.int32()) for name in ("distance", "start", "end")]
        self.result_type = pa.list_(pa.struct([("item_id", id_type), *match_fields]))
        words = _tokenize_and_normalise(
            pa.array([item.text for item in items], pa.string())
        )
        word_counts = np.diff(words.offsets)
        self._ids = [item.item_id for item in items]
        self._words = words.hashes()
        self._offsets = words.offsets
        self._budgets = word_counts * error_percent // 100

        segment_counts = np.minimum(self._budgets + 1, word_counts)
        item_idx = offsets_to_parent_indices(lengths_to_offsets(segment_counts))
        segment_idx = concat_ranges(np.zeros_like(segment_counts), segment_counts)
        starts = segment_idx * word_counts[item_idx] // segment_counts[item_idx]
        lengths = (segment_idx + 1) * word_counts[item_idx] // segment_counts[
            item_idx
        ] - starts
        self._lengths = np.unique(lengths).tolist()
        hashes = np.empty(len(item_idx), np.uint64)
        for length in self._lengths:
            length_mask = lengths == length
            hashes[length_mask] = hash_windows(self._words, length)[
                (words.offsets[item_idx] + starts)[length_mask]
            ]

        order = np.argsort(hashes)
        unique_hashes, self._copies = np.unique(hashes, return_counts=True)
        self._pieces, self._first = pd.Index(unique_hashes), lengths_to_offsets(
            self._copies
        )
        self._item_of_piece = item_idx[order]
        self._start_of_piece = starts[order]

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = _tokenize_and_normalise(texts)
        hashes = words.hashes()
        leaks_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (row, item_idx), hits in groupby(
            self._hits(words, hashes), lambda hit: hit[:2]
        ):
            doc_hashes = hashes[words.offsets[row] : words.offsets[row + 1]]
            leak = self._verify(item_idx, doc_hashes, [hit[2] for hit in hits])
            if leak:
                leaks_by_row[row].append(leak)
        return pa.array(leaks_by_row, self.result_type)

    def _hits(self, words: Words, hashes: np.ndarray) -> list[list[int]]:
        """Return sorted (row, item index, implied item start) candidates from segment matches."""
        hits = [np.empty((0, 3), np.int64)]
        for length in self._lengths:
            positions = words.window_starts(length)
            entries = self._pieces.get_indexer(hash_windows(hashes, length)[positions])
            positions = positions[entries >= 0]
            entries = entries[entries >= 0]
            segments = concat_ranges(self._first[entries], self._copies[entries])
            positions = np.repeat(positions, self._copies[entries])
            rows = np.searchsorted(words.offsets, positions, "right") - 1
            starts = positions - words.offsets[rows] - self._start_of_piece[segments]
            hits.append(np.column_stack([rows, self._item_of_piece[segments], starts]))
        return np.unique(np.concatenate(hits), axis=0).tolist()

    def _verify(
        self, item_idx: int, doc_hashes: np.ndarray, starts: Sequence[int]
    ) -> tuple | None:
        """Match the item against the regions around its hits, merging overlapping regions first."""
        pattern = self._words[
            self._offsets[item_idx] : self._offsets[item_idx + 1]
        ].tolist()
        max_edits = int(self._budgets[item_idx])
        regions: list[list[int]] = []
        for start in starts:
            low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
            if regions and low <= regions[-1][1]:
                regions[-1][1] = high
            else:
                regions.append([low, high])

        matches = (
            (*find_best_fuzzy_match(pattern, doc_hashes[low:high].tolist()), low)
            for low, high in regions
        )
        distance, length, low = min(matches, key=lambda match: match[0])
        if distance > max_edits:
            return None
        end = low + length
        _, length = find_best_fuzzy_match(
            pattern[::-1], doc_hashes[low:end][::-1].tolist()
        )
        return self._ids[item_idx], distance, end - length, end

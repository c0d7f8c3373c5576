"""Near-duplicate detection with SimHash fingerprints and anchor points.

Similar fingerprints are found with a covering code (Afrati et al., "Fuzzy joins using MapReduce",
2012). Each fingerprint is bucketed under the codeword within the covering radius, its home anchor,
and probes all anchors within that radius plus the distance threshold. By the triangle inequality,
these include the home anchor of each of its neighbours. Fingerprints in hot buckets are compared
with each other using a finer code instead, so no probe costs more than 128 comparisons, regardless
of skew. Probes dominate the cost, so fingerprints that provably have no neighbour are pruned first.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from jobloom.llm.batches import make_text_udf
from jobloom.llm.columns import row_key, unique_column_name, sanitise_text
from jobloom.operators.balance import Lookup, get_shuffle_partitions
from jobloom.operators.graph import with_component
from jobloom.sources.literals import create_local_dataframe
from jobloom.sources.storage import materialize

_HASH_SEED = 42
_COVERING_RADIUS = 1
_MAX_MOVES = 1_000_000
_MAX_PARITY_BITS = 6
# Each anchor of the finest code covers 64 words, and two fingerprints fold to each word.
_MAX_BUCKET_SIZE = 128
# At distance 2, three blocks span 38+ bits, so chance collisions are rare even among a billion
# fingerprints.
_MIN_MATCHING_BLOCKS = 3


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text, as a signed long.

    ASCII letters are lowercased, and a bit is set if it is set in more than half of the shingles'
    XXH64 hashes. A text with fewer than ``shingle_words`` words is treated as a single shingle, and
    a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return make_text_udf(compute, pa.int64())(text.cast("binary"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = votes > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


@dataclass(frozen=True)
class HammingCover:
    """A covering code that uses Hamming codewords as anchors.

    Every word is within one bit of exactly one anchor. Fingerprints are XOR-folded to the code
    length, which never increases their Hamming distance. At distance 2, five parity bits give 2^26
    anchors and 156 probes per fingerprint. Six give 2^57 anchors and 652 probes.
    """

    parity_bits: int = 5

    def __post_init__(self):
        if not 2 <= self.parity_bits <= _MAX_PARITY_BITS:
            raise ValueError("a Hamming code within 64 bits has 2 to 6 parity bits")

    @property
    def length(self) -> int:
        return 2**self.parity_bits - 1

    def fold(self, fingerprint: Column) -> Column:
        blocks = [
            shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        ]
        folded = reduce(lambda acc, block: acc.bitwiseXOR(block), blocks)
        return folded.bitwiseAND(2**self.length - 1)

    def syndrome(self, word: Column) -> Column:
        """Return the XOR of the 1-based positions of the set bits, which is zero for a codeword."""

        def compute_parity_bit(index: int) -> Column:
            mask = sum(1 << bit for bit in range(self.length) if (bit + 1) >> index & 1)
            return shiftleft(bit_count(word.bitwiseAND(mask)) % 2, index)

        return reduce(add, map(compute_parity_bit, range(self.parity_bits)))

    def reaches(self, radius: int) -> bool:
        """Check whether the ``moves`` lookup table for this radius is small enough to broadcast."""
        return (
            sum(math.comb(self.length, count) for count in range(radius + 1))
            <= _MAX_MOVES
        )

    def finer(self, radius: int) -> "HammingCover | None":
        """Return the code with one more parity bit if it exists and supports ``radius``."""
        if self.parity_bits == _MAX_PARITY_BITS:
            return None
        finer_cover = HammingCover(self.parity_bits + 1)
        return finer_cover if finer_cover.reaches(radius) else None

    def moves(self, radius: int) -> list[tuple[int, int]]:
        """Return a ``(syndrome, mask)`` pair for every mask with up to ``radius`` bits set.

        XORing the mask into a word with that syndrome gives a codeword.
        """
        if not self.reaches(radius):
            raise ValueError(f"a word has too many anchors within {radius} bits")
        positions = range(1, self.length + 1)
        return [
            (reduce(xor, flipped, 0), sum(1 << (position - 1) for position in flipped))
            for count in range(radius + 1)
            for flipped in combinations(positions, count)
        ]

    def visits(self, prints: DataFrame, radius: int) -> DataFrame:
        """Pair each ``fingerprint`` with every ``anchor`` within ``radius`` bits after folding."""
        masks = create_local_dataframe(
            prints.sparkSession, self.moves(radius), "syndrome int, flips long"
        )
        folded = prints.select(
            "fingerprint", self.fold(col("fingerprint")).alias("word")
        )
        with_syndrome = folded.withColumn("syndrome", self.syndrome(col("word")))
        anchor = col("word").bitwiseXOR(col("flips")).alias("anchor")
        return with_syndrome.join(broadcast(masks), "syndrome").select(
            "fingerprint", anchor
        )


def find_similar_fingerprint_pairs(
    prints: DataFrame, max_distance: int = 2, cover: HammingCover = HammingCover()
) -> DataFrame:
    """Find all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair can be found at either fingerprint's home anchor, so hot anchors are skipped and only
    pairs whose home anchors are both hot fall back to the finer code. Above distance 3, the finest
    code needs too many masks, so the 31-bit code's buckets are joined regardless of their size.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    homes = cover.visits(prints, _COVERING_RADIUS)
    finer = cover.finer(_COVERING_RADIUS + max_distance)
    hot_anchors = _find_hot_anchors(homes) if finer else None
    if hot_anchors is None:
        return _meetings(prints, homes, max_distance, cover).filter(col("a") < col("b"))

    bucketed = materialize(hot_anchors.join(homes, ["anchor"], "left"), "homes")
    is_hot = col("count").isNotNull()
    matches = _meetings(prints, bucketed.filter(~is_hot), max_distance, cover)
    pairs = matches.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    return pairs.union(
        find_similar_fingerprint_pairs(bucketed.filter(is_hot), max_distance, finer)
    )


def _find_hot_anchors(homes: DataFrame) -> Lookup | None:
    """Return the ``anchor`` and ``count`` of each oversized bucket, or None if there are none."""
    bucket_sizes = homes.groupBy("anchor").count()
    oversized = Lookup.of(
        bucket_sizes.filter(col("count") > _MAX_BUCKET_SIZE), "crowded-anchors"
    )
    return None if oversized.rows.isEmpty() else oversized


def _meetings(
    prints: DataFrame, homes: DataFrame, max_distance: int, cover: HammingCover
) -> DataFrame:
    """Join on anchor to pair each fingerprint ``a`` with every neighbour ``b`` in ``homes``."""
    # The joins below fan out, so use more partitions than the input size alone would need.
    partitioned = prints.select("fingerprint").repartition(
        get_shuffle_partitions(prints.sparkSession)
    )
    probe_side = cover.visits(partitioned, _COVERING_RADIUS + max_distance).toDF(
        "a", "anchor"
    )
    build_side = homes.select(col("fingerprint").alias("b"), "anchor")
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    candidate_pairs = probe_side.join(build_side.hint("shuffle_hash"), "anchor")
    return candidate_pairs.filter(distance.between(1, max_distance)).select("a", "b")


def _filter_candidate_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Filter distinct fingerprints to those that may have a neighbour within ``max_distance``.

    When split into ``max_distance`` + 3 blocks, neighbours match in at least three. A fingerprint
    that doesn't share three blocks with any other therefore has no neighbour, which a count detects
    without generating pairs.
    """
    count = max_distance + _MIN_MATCHING_BLOCKS
    blocks = [
        sum(1 << bit for bit in range(64) if bit * count // 64 == n)
        for n in range(count)
    ]
    masks = np.array(
        [*map(sum, combinations(blocks, _MIN_MATCHING_BLOCKS))], np.uint64
    ).astype(np.int64)
    masked = prints.select("fingerprint", explode(lit(masks)).alias("mask"))
    blocking_keys = (col("fingerprint").bitwiseAND(col("mask")), "mask")
    # An explicit partition count stops AQE from coalescing these narrow rows into large sorts.
    partitioned = masked.repartition(
        get_shuffle_partitions(prints.sparkSession), *blocking_keys
    )
    counted = partitioned.withColumn(
        "alike", F.count("*").over(Window.partitionBy(*blocking_keys))
    )
    return counted.filter(col("alike") > 1).select("fingerprint").distinct()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cover: HammingCover = HammingCover(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the connected component formed by linking fingerprints at
    most ``max_distance`` bits apart. Null and empty texts have fingerprint zero and are linked like
    any other. Duplicate rows are preserved. ``component_id`` is null only if every id in the group
    is null.
    """
    # The text hash only breaks ties between rows with the same id, so it can't affect component_id.
    row = row_key(doc_id, text).dropFields("text_hash")
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, cover, row, text
    )
    component_id = col("first.doc_id").alias("component_id")
    return members.select("row.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cover: HammingCover = HammingCover(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping exactly one full row per group: the one with the smallest id.

    Groups are those of ``find_near_duplicate_groups``. Ties on id are broken by a hash of the text.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, cover, row_key(doc_id, text), text
    )
    key = unique_column_name(docs, "row")
    canonical_keys = members.filter(col("row") == col("first")).select(
        col("row").alias(key)
    )
    deduplicated = docs.withColumn(key, row_key(doc_id, text)).dropDuplicates([key])
    return deduplicated.join(canonical_keys.distinct(), key, "semi").drop(key)


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    cover: HammingCover,
    row: Column,
    text: str,
) -> DataFrame:
    """Return each ``row`` key with its ``fingerprint`` and its group's canonical key, ``first``.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. A row
    with no duplicates or candidate neighbours skips the search and grouping, and is its own
    canonical row.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    fingerprint = simhash(sanitise_text(text), shingle_words).alias("fingerprint")
    rows = materialize(docs.select(row.alias("row"), fingerprint), "fingerprints")
    rank = struct(col("row.doc_id").isNull().alias("nameless"), "row")
    stats = rows.groupBy("fingerprint").agg(
        F.min(rank).alias("rank"), F.count("*").alias("rows")
    )
    fingerprints = materialize(stats, "distinct-fingerprints")

    candidates = materialize(
        _filter_candidate_fingerprints(fingerprints, max_distance),
        "searched-fingerprints",
    )
    edges = find_similar_fingerprint_pairs(candidates, max_distance, cover)
    has_duplicates = col("rows") > 1
    singletons = fingerprints.filter(~has_duplicates).join(
        candidates, "fingerprint", "semi"
    )
    vertices = materialize(
        fingerprints.filter(has_duplicates).union(singletons), "groupable-fingerprints"
    )
    components = with_component(vertices, "fingerprint", edges)
    groups = components.groupBy("component").agg(
        F.min("rank")["row"].alias("first"), F.sum("rows").alias("size")
    )
    canonical_keys = Lookup.of(groups.filter(col("size") > 1).drop("size"), "groups")
    grouped = canonical_keys.join(components, ["component"]).select(
        "fingerprint", "first"
    )
    joined = Lookup.of(grouped, "grouped-fingerprints").join(
        rows, ["fingerprint"], "left"
    )
    return joined.withColumn("first", coalesce("first", "row"))

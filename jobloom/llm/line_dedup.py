"""Remove boilerplate, defined as lines that appear on many distinct sites.

Counting distinct sites rather than occurrences preserves lines repeated only within one site. Each
line's site count is estimated with a fixed-size HyperLogLog sketch that is merged map-side, so
very frequent lines do not skew the aggregation. Exact counts are computed only for lines whose
estimate is too close to the threshold to be reliable.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from jobloom.functions.text import evaluate_once, strip
from jobloom.llm.columns import join_findings, row_key
from jobloom.operators.balance import Lookup
from jobloom.sources.storage import materialize

# Minimum distance from the threshold, in standard errors, for an estimate to be trusted.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    keep_first: bool = False,
    sketch_bits: int = 12,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Remove every line that appears on at least ``min_sites`` distinct sites.

    Texts are split on line feeds, and lines are compared with surrounding whitespace stripped.
    Blank lines are always kept. Adds ``removed_lines``, the zero-based indices of removed lines.
    With ``keep_first``, a line is kept in the lowest-id document that contains it, so one copy of a
    widely mirrored article is retained. Each sketch has 2^``sketch_bits`` registers.

    Null texts stay null, and a text with all lines removed becomes empty. Null sites are not
    counted, and a null id never qualifies as first; boilerplate is still removed from such rows.
    Duplicate rows do not increase the site count and all get the same result.
    """
    join_key = row_key(doc_id, text)
    site_hash = when(col(site).isNotNull(), xxhash64(site)).alias("site")
    numbered_lines = posexplode(transform(split("text", "\n"), strip)).alias(
        "number", "line"
    )
    # Compute the key before exploding; in the same select it would hash the full text per line.
    keyed_docs = docs.select(join_key.alias("row"), site_hash, col(text).alias("text"))
    nonblank_lines = keyed_docs.select("row", "site", numbered_lines).filter(
        col("line") != ""
    )
    lines = materialize(nonblank_lines.withColumn("line", unhex(md5("line"))), "lines")

    boilerplate = Lookup.of(
        find_cross_site_lines(lines, min_sites, sketch_bits), "boilerplate"
    )
    lines_to_remove = boilerplate.join(lines.drop("site"), ["line"])
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            coalesce(col("row.doc_id") != col("first"), lit(True))
        )
    removals = lines_to_remove.groupBy("row").agg(
        sort_array(collect_set("number")).alias("found")
    )

    def rebuild_text(doc_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(doc_lines) - 1), "removed_lines"
        )
        return array_join(transform(retained_indices, lambda i: doc_lines[i]), "\n")

    annotated_docs = join_findings(
        docs, join_key, materialize(removals, "cuts"), "removed_lines"
    )
    cleaned_text = when(
        size("removed_lines") > 0, evaluate_once(split(text, "\n"), rebuild_text)
    )
    return annotated_docs.withColumn(text, cleaned_text.otherwise(col(text)))


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, with its lowest doc id as ``first``.

    The input must have ``line``, ``site`` and ``row`` columns.
    """
    if min_sites < 2:
        raise ValueError("boilerplate stands on two sites at least")
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    estimates = lines.groupBy("line").agg(
        approx_site_count, F.min("row.doc_id").alias("first")
    )

    margin = math.ceil(
        min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    )
    candidates = materialize(
        estimates.filter(col("sites") >= min_sites - margin), "spread"
    )
    is_certain = col("sites") >= min_sites + margin
    near_threshold = Lookup.of(
        candidates.filter(~is_certain).select("line", "first"), "near-threshold"
    )
    occurrences = near_threshold.join(lines, ["line"])
    exact_counts = occurrences.groupBy("line", "first").agg(
        count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites)
    return candidates.filter(is_certain).unionByName(confirmed).drop("sites")

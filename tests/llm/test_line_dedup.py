"""Test boilerplate removal against a reference that uses exact distinct site counts."""

import random
from collections import defaultdict

from jobloom.llm import queries
from jobloom.llm.line_dedup import remove_boilerplate
from jobloom.sources.literals import create_local_dataframe
from tests.llm.support import collect_by_doc_id
from tests.support import assert_same_rows


def pages(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id long, source string, text string"
    ).repartition(3)


def reference_line_dedup(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, site, text in rows:
        for line in (text or "").split("\n"):
            if line.strip() and site is not None:
                sites_by_line[line.strip()].add(site)
    cleaned_rows = []
    for doc_id, site, text in rows:
        lines = (text or "").split("\n")
        removed_indices = [
            i
            for i, line in enumerate(lines)
            if len(sites_by_line[line.strip()]) >= min_sites
        ]
        cleaned_text = "\n".join(
            line for line in lines if len(sites_by_line[line.strip()]) < min_sites
        )
        cleaned_rows.append((doc_id, site, text and cleaned_text, removed_indices))
    return cleaned_rows


def test_line_frequency_counts_distinct_sites_not_occurrences(spark, as_if_large):
    rows = [
        (i, "big", f"Menu of big\nstory {i}\nAll rights reserved") for i in range(60)
    ]
    rows += [
        (100, "b", "  All rights reserved\r\n\n \nquoted twice"),
        (101, "", "quoted twice"),
    ]
    rows += [(102, "", "All rights reserved")] * 2 + [
        (102, "d", "All rights reserved\nsame id")
    ]
    rows += [
        (None, None, "quoted twice\nAll rights reserved"),
        (103, "e", None),
        (104, "f", ""),
    ]
    rows += [(105, "g", "\n".join(["All rights reserved", "own line"] * 50_000))]
    result = remove_boilerplate(pages(spark, rows), min_sites=3)
    assert_same_rows(result, reference_line_dedup(rows, 3))
    assert result.filter("doc_id = 7").first().text == "Menu of big\nstory 7"


def test_result_is_exact_with_low_precision_sketch(spark):
    rng = random.Random(5)
    lines_by_site = defaultdict(list)
    for num_sites in [*range(190, 211), 3, 40, 900]:
        for site in rng.sample(range(1000), num_sites):
            lines_by_site[site].append(f"on {num_sites} sites")
    rows = [
        (site, f"site{site}", "\n".join(site_lines))
        for site, site_lines in lines_by_site.items()
    ]
    result = remove_boilerplate(pages(spark, rows), min_sites=200, sketch_bits=6)
    assert_same_rows(result, reference_line_dedup(rows, 200))


def test_keep_first_retains_one_copy_of_mirrored_article(spark):
    rows = [(i, f"site{i}", f"headline\nbody\nfooter {i}") for i in range(3)]
    result = remove_boilerplate(pages(spark, rows), min_sites=3, keep_first=True)
    assert collect_by_doc_id(result, "text") == [
        "headline\nbody\nfooter 0",
        "footer 1",
        "footer 2",
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    rows = [(row["doc_id"], row["source"], row["text"]) for row in sample_documents]
    expected = [
        (*row[:3], len(row[3]), row[3]) for row in reference_line_dedup(rows, 5)
    ]
    assert any(row[3] for row in expected)
    assert_same_rows(queries.texts_without_boilerplate(spark, sample_dir), expected)

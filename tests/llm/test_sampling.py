"""Test that training samples are bounded, optionally balanced, and independent of partitioning."""

from collections import Counter

from jobloom.llm.sampling import draw_bounded_sample
from tests.support import assert_same_rows, collect_tuples


def examples(spark):
    label_expr = (
        "CASE WHEN id < 7 THEN 'rare' WHEN id % 10 > 0 THEN 'common' END AS label"
    )
    return spark.range(6000).selectExpr("string(least(id, 4000)) AS text", label_expr)


def test_sample_is_bounded_and_deterministic(spark):
    sample = draw_bounded_sample(examples(spark), 100)
    assert sample.count() == sample.dropna().distinct().count() == 100
    assert_same_rows(draw_bounded_sample(examples(spark).repartition(7), 100), sample)


def test_balanced_sample_retains_all_minority_class_rows(spark):
    sample = draw_bounded_sample(examples(spark), 100, balanced=True)
    assert Counter(collect_tuples(sample.select("label"))) == {
        ("rare",): 7,
        ("common",): 50,
    }

"""Tests for the physical plan properties that queries need in order to scale."""

import re
from types import SimpleNamespace

import pytest

from jobloom.queries.catalog import all_queries
from jobloom.queries.inputs import read_jobs
from jobloom.session import scoped_settings
from jobloom.sources import storage

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", scan)
        for scan in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_cleaning_avoids_shuffles_and_python_udfs(spark, tiny_dir, plan_of):
    plan = plan_of(read_jobs(spark, tiny_dir))
    assert not re.search("Exchange|EvalPython|InArrow", plan)
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("total_jobs", []),
        ("jobs_by_level", ["experience"]),
        ("skill_demand_ranked", ["key_skills"]),
        ("salary_by_skill", ["salary", "key_skills"]),
        ("hiring_insights", ["experience", "salary", "key_skills"]),
        ("page_company", ["fetch_id", "url", "html"]),
    ],
)
def test_query_scans_once_and_prunes_columns(spark, tiny_dir, plan_of, name, columns):
    assert scanned_columns(plan_of(QUERIES[name](spark, tiny_dir))) == [columns]


@pytest.mark.parametrize(
    "name",
    [
        "page_text",
        "extraction_fill_rates",
        "unseen_listings",
        "posting_assemble",
        "listing_page_mismatch",
    ],
)
def test_large_table_is_parsed_without_shuffling_html(
    spark, tiny_dir, as_if_large, plan_of, name
):
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        plan = plan_of(QUERIES[name](spark, tiny_dir))
    shuffle_inputs = re.findall(r"(?:Exchange|Sort)\nInput.*", plan)
    assert shuffle_inputs and not any("html" in columns for columns in shuffle_inputs)
    assert len(re.findall(r"\) MapInArrow", plan)) == 1
    assert sum("html" in columns for columns in scanned_columns(plan)) == 1


def test_top_skills_applies_window_group_limit_before_shuffle(spark, tiny_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        QUERIES["top_skills_by_segment"](spark, tiny_dir)
    )


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    folder = storage.create_scratch_folder(spark, "test")
    assert folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_rolling_checkpoint_keeps_only_latest_step(spark):
    checkpoint = storage.RollingCheckpoint("relayed")
    doubled = checkpoint.store(checkpoint.store(spark.range(5)).selectExpr("2 * id"))
    shared_folder = storage.Folder(spark, storage.get_shared_folder(spark))
    assert (doubled.count(), len(shared_folder.names("*-relayed-*"))) == (5, 1)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

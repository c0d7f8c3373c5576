"""Tests for model quality on held-out jobs, label leakage, and recovery of injected skills."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, pmod, when, xxhash64

from jobloom.models import aliases, phrases, salary, segments
from jobloom.models.level import LevelModel
from jobloom.models.salary import SalaryModel
from jobloom.models.skill_tagger import SkillTagger
from jobloom.models.supervised import add_held_out_flag
from jobloom.plans.training import train_and_apply
from jobloom.queries import models
from jobloom.queries.inputs import read_jobs
from jobloom.skill_model import FLAGGED_SKILLS, SCORED_SKILLS, get_column_names
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    make_jobs_df,
    records,
    run_duckdb_query,
    collect_tuples,
)

CUTOFF = models.HELD_OUT_FROM


def test_holdout_split_uses_first_scrape_per_job_url(spark, data_dir):
    jobs = run_duckdb_query(data_dir, "all_jobs").to_pandas()
    held_out = jobs.groupby("job_url").scraped_at.transform("min") >= CUTOFF
    actual = add_held_out_flag(read_jobs(spark, data_dir), CUTOFF).select(
        "posting_id", "held_out"
    )
    assert_same_rows(actual, zip(jobs.posting_id, held_out))


def test_salary_estimates_beat_median_baseline(spark, sample_dir):
    actual = models.salary_estimates(spark, sample_dir).toPandas()
    assert len(actual) == read_jobs(spark, sample_dir).count()
    assert actual.predicted_salary.between(0, 1_000).all()
    test = actual[actual.held_out].dropna()
    median = actual[~actual.held_out].salary_lpa_min.median()
    mae = (test.predicted_salary - test.salary_lpa_min).abs().mean()
    assert mae <= 0.7 * (median - test.salary_lpa_min).abs().mean()


def test_level_predictions_beat_majority_class_baseline(spark, sample_dir):
    actual = models.level_prediction(spark, sample_dir).toPandas()
    assert set(actual.predicted_level) == {"Entry", "Mid", "Senior"}
    labelled = actual[actual.experience_level != "Unknown"]
    test = labelled[labelled.held_out]
    majority_class = labelled[~labelled.held_out].experience_level.mode()[0]
    accuracy = (test.experience_level == test.predicted_level).mean()
    assert accuracy >= (test.experience_level == majority_class).mean() + 0.2


def test_skill_scores_rank_tagged_jobs_first(spark, sample_dir):
    predictions = models.skill_prediction(spark, sample_dir)
    actual = predictions.toPandas()
    assert (
        len(actual)
        == 9 * read_jobs(spark, sample_dir).dropna(subset=["job_description"]).count()
    )
    assert actual.score.between(0, 1).all()
    score_diffs = [
        rows.score[rows.tagged == 1].values[:, None]
        - rows.score[rows.tagged == 0].values
        for _, rows in actual[actual.held_out].groupby("skill")
    ]
    aucs = [np.mean(np.sign(diff) + 1) / 2 for diff in score_diffs]
    assert np.mean(aucs) >= 0.8
    reported_auc = SkillTagger.evaluate(predictions.filter("held_out"))["mean_auc"]
    assert reported_auc == pytest.approx(np.mean(aucs), abs=1e-4)


@pytest.mark.parametrize(
    ("model_type", "truth", "false_truth", "prediction"),
    [
        (SalaryModel, "salary_lpa_min", 500.0, ["predicted_salary"]),
        (LevelModel, "experience_level", "Senior", ["predicted_level"]),
        (SkillTagger, "has_sql", 1, ["skill", "score"]),
    ],
)
def test_saved_model_matches_in_memory_model_without_label_leakage(
    spark,
    awkward_dir,
    tmp_path,
    as_if_large,
    model_type,
    truth,
    false_truth,
    prediction,
):
    jobs = add_held_out_flag(read_jobs(spark, awkward_dir), CUTOFF)
    examples = model_type.examples(jobs)
    in_memory_predictions = model_type.fit(
        examples.filter("labelled AND NOT held_out")
    ).predict(examples)

    mislabelled_jobs = jobs.withColumn(
        truth, when(jobs.held_out, false_truth).otherwise(col(truth))
    )
    saved_predictions = train_and_apply(
        model_type, mislabelled_jobs, str(tmp_path), CUTOFF
    ).predictions
    actual = sorted(collect_tuples(saved_predictions.select("posting_id", *prediction)))
    expected = sorted(
        collect_tuples(in_memory_predictions.select("posting_id", *prediction))
    )
    assert None not in [row[-1] for row in actual]
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])


@pytest.mark.parametrize(
    ("model_type", "expected"),
    [
        (SalaryModel, pytest.approx(4)),
        (LevelModel, "Senior"),
        (SkillTagger, pytest.approx(0.25)),
    ],
)
def test_training_with_one_or_zero_examples(spark, tmp_path, model_type, expected):
    labelled_job = {
        "salary": "4 LPA",
        "experience": "9 years",
        "key_skills": "Go",
        "job_description": "",
    }
    jobs = make_jobs_df(spark, [labelled_job, {"job_description": "never seen"}])
    train = partial(train_and_apply, model_type, jobs, str(tmp_path))
    assert all(
        row[-1] == expected for row in collect_tuples(train(at(days=1)).predictions)
    )
    assert {row[-1] for row in collect_tuples(train(at()).predictions)} == {None}


def test_training_keeps_large_salaries_and_excludes_infinite_values(spark, tmp_path):
    salary_col = when(col("posting_id") == 1, 500_000.0).otherwise(float("inf"))
    jobs = make_jobs_df(spark, [{}, {}]).withColumn("salary_lpa_min", salary_col)
    training = train_and_apply(SalaryModel, jobs, str(tmp_path), at(days=1))
    assert [row[-1] for row in collect_tuples(training.predictions)] == pytest.approx(
        [500_000] * 2
    )


def test_clustering_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_STEPS", 6)
    with pytest.raises(RuntimeError, match="did not converge"):
        segments.segment_jobs(read_jobs(spark, awkward_dir))


def test_regression_matches_least_squares_on_all_jobs(spark, data_dir):
    features = ["experience_min", *get_column_names(SCORED_SKILLS)]
    jobs = run_duckdb_query(data_dir, "clean_jobs").to_pandas()
    jobs = jobs[(jobs.salary_lpa_min > 0) & (jobs.experience_min <= 50)].assign(
        intercept=1
    )
    terms = ["intercept", *features]
    coefficients = np.linalg.lstsq(
        jobs[terms].astype(float), np.log(jobs.salary_lpa_min)
    )[0]
    expected = [
        (term, value, len(jobs)) for term, value in zip(terms, coefficients.tolist())
    ]
    assert_same_rows(models.salary_regression(spark, data_dir), expected)


def test_constant_feature_has_zero_coefficient(spark):
    rows = [
        {"salary": f"{2**n} LPA", "experience": str(n), "key_skills": "SQL"}
        for n in (1, 2, 3)
    ]
    actual = {
        row[0]: row[1]
        for row in collect_tuples(salary.salary_regression(make_jobs_df(spark, rows)))
    }
    assert actual == pytest.approx(
        dict.fromkeys(actual, 0) | {"experience_min": np.log(2)}
    )


def test_segments_are_compact_and_independent_of_partitioning(spark, data_dir):
    flags = get_column_names(FLAGGED_SKILLS)
    actual = models.job_segments(spark, data_dir)
    jobs = (
        run_duckdb_query(data_dir, "clean_jobs").to_pandas().dropna(subset="key_skills")
    )
    jobs = jobs.merge(actual.toPandas(), "outer", "posting_id", validate="1:1")
    points = jobs[flags].values
    centroids = jobs.groupby("segment")[flags].mean()
    distances = np.linalg.norm(points[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == list(range(6))
    assert jobs.distance.values == pytest.approx(
        distances[np.arange(len(jobs)), jobs.segment]
    )
    assert jobs.distance.values == pytest.approx(distances.min(axis=1))
    assert (jobs.distance**2).sum() <= 0.72 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    rerun = segments.segment_jobs(read_jobs(spark, data_dir).repartition(3))
    assert_same_rows(rerun.assignments, actual)
    sizes = jobs.groupby("segment").size().tolist()
    assert_same_rows(
        rerun.segments, [(n, sizes[n], *centroids.loc[n].tolist()) for n in range(6)]
    )


def test_clustering_with_fewer_skill_profiles_than_segments(spark):
    jobs = make_jobs_df(
        spark, [{"key_skills": text} for text in ("SQL", "SQL", "AWS", None)]
    )
    actual = records(segments.segment_jobs(jobs).assignments)
    assert {(row["segment"], row["distance"]) for row in actual} == {(0, 0), (1, 0)}


def test_discovers_injected_phrase_and_ignores_ordinary_words(spark):
    # The tool names are synthetic.
    tools = [f"Tool{letter} Studio" for letter in "abcdefghij"]
    template = "You will use {} daily. Our Pune Office is close by."
    rows = [
        {"job_description": template.format(tool), "key_skills": tool} for tool in tools
    ]
    rows += [
        {"job_description": template.format(tool)}
        for tool in ("Zeta Query", "Known Term")
    ]
    postings = make_input_df(
        spark, "postings", [*rows, {}, {"job_description": "😀 ..."}]
    )
    known_skills = phrases.known_skills(
        postings, make_input_df(spark, "skill_terms", [{"term": "KNOWN term"}])
    )
    actual = phrases.discover_phrases(postings, known_skills)
    assert collect_tuples(actual.select("phrase", "mentions")) == [("zeta query", 1)]


@pytest.mark.parametrize(
    ("known_form", "planted"),
    [
        ("Tool{} Studio", "Zeta Query Data Flow Suite"),
        ("tool{} for open data work", "zeta with very many words"),
    ],
)
def test_discovers_five_word_skill(spark, known_form, planted):
    tools = [known_form.format(letter) for letter in "abcdefghij"]
    rows = [
        {"job_description": f"We use {tool} daily.", "key_skills": tool}
        for tool in tools
    ]
    postings = make_input_df(
        spark, "postings", [*rows, {"job_description": f"We use {planted} daily."}]
    )
    known_skills = phrases.known_skills(
        postings, make_input_df(spark, "skill_terms", [])
    )
    actual = phrases.discover_phrases(postings, known_skills)
    assert collect_tuples(actual.select("phrase")) == [(planted.lower(),)]


def test_finds_phrase_at_end_of_long_clause(spark):
    postings = make_input_df(
        spark, "postings", [{"job_description": "word " * 100_000 + "Zeta Query"}]
    )
    actual = phrases.count_phrase_contexts(phrases.extract_clauses(postings), [1, 2, 3])
    actual = actual.filter("phrase = 'zeta query'")
    assert collect_tuples(actual) == [("zeta query", "word X X |", 1)]


def test_phrase_discovery_recovers_held_out_skills(spark, sample_dir, as_if_large):
    jobs = read_jobs(spark, sample_dir)
    known_skills = phrases.known_skills(jobs, make_input_df(spark, "skill_terms", []))
    is_held_out = pmod(xxhash64("phrase"), 10) == 0
    text = " ".join(
        row[0] or "" for row in collect_tuples(jobs.select("job_description"))
    ).lower()
    held_out = {
        phrase
        for (phrase,) in collect_tuples(known_skills.filter(is_held_out))
        if f" {phrase} " in text
    }
    discovered = {
        row[0]
        for row in collect_tuples(
            phrases.discover_phrases(jobs, known_skills.filter(~is_held_out))
        )
    }
    assert len(held_out & discovered) >= 0.8 * len(held_out) > 0


def test_aliases_require_similar_spelling_and_context(spark, as_if_large):
    rng = random.Random(4)
    ml_variants = ["Machine Learning"] * 2 + ["ML"]
    rows = [f"{rng.choice(ml_variants)}, Python, Statistics" for _ in range(150)]
    rows += [
        f"{rng.choice(['Excel', 'Excel', 'MS Excel'])}, Pivots, Macros"
        for _ in range(150)
    ]
    rows += ["SQL, NoSQL, Indexing"] * 40 + ["SQL, Indexing"] * 40
    rows += ["Excellence, Coaching"] * 40 + ["Power BI", "Power BI", "PowerBI", None]
    jobs = make_jobs_df(spark, [{"key_skills": text} for text in rows])
    actual = aliases.discover_aliases(jobs, make_input_df(spark, "skill_terms", []))
    assert set(collect_tuples(actual.select("alias", "canonical", "evidence"))) == {
        ("ml", "machine learning", "initials"),
        ("ms excel", "excel", "wording"),
        ("powerbi", "power bi", "spacing"),
    }


def test_discovers_rare_aliases_from_infrequent_cooccurring_skills(spark):
    rng = random.Random(5)
    common_skills = ["".join(rng.choices("bcdfghjkl", k=9)) for _ in range(70)]
    rows = [", ".join(rng.sample(common_skills, 6)) for _ in range(1500)]
    rows += ["Geographic Information Systems, Cartography, Surveying"] * 9
    rows += ["GIS, Cartography, Surveying"] * 3 + ["Geodesy, Lidar, Drones"] * 25
    rows += ["Geodesi, Lidar, Drones", "Geodeny, Baking, Icing"]
    jobs = make_jobs_df(spark, [{"key_skills": text} for text in rows])
    actual = aliases.discover_aliases(jobs, make_input_df(spark, "skill_terms", []))
    assert set(collect_tuples(actual.select("alias", "canonical", "evidence"))) == {
        ("gis", "geographic information systems", "initials"),
        ("geodesi", "geodesy", "typo"),
    }


def test_products_in_same_family_are_not_aliases(spark, sample_dir):
    actual = dict(
        row[:2]
        for row in collect_tuples(models.skill_alias_discovery(spark, sample_dir))
    )
    assert actual.items() >= {"powerbi": "power bi", "ms excel": "excel"}.items()
    products = {
        "mysql",
        "postgresql",
        "pl/sql",
        "sql server",
        "aws glue",
        "azure data factory",
    }
    assert not products & set(actual)

"""Employer profiles, employer name clustering and repost detection."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    product,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from jobloom.analytics.comparisons import compute_median_salaries
from jobloom.analytics.measures import (
    SALARY,
    job_count,
    explode_skills,
    aggregate_job_weights,
)
from jobloom.functions.dates import utc_date
from jobloom.functions.fields import normalise_employer_name
from jobloom.functions.page_rules import MIN_DESCRIPTION_LENGTH
from jobloom.functions.text import fingerprint
from jobloom.functions.urls import strip_query_string
from jobloom.operators.balance import Lookup
from jobloom.operators.graph import build_star_edges, with_component
from jobloom.operators.similarity import build_one_edit_edges
from jobloom.operators.versions import (
    get_current_jobs,
    get_current_jobs_with_first_seen,
    merge_current,
)
from jobloom.skill_model import SCORED_SKILLS, get_column_names
from jobloom.sources.storage import checkpoint, materialize

# Legal entity suffixes, stripped before matching company names.
LEGAL_SUFFIXES = (
    " pvt ltd",
    " pvt. ltd.",
    " private limited",
    " limited",
    " llp",
    ", inc.",
)
# Shorter names that are one edit apart are too often different companies.
MIN_FUZZY_LENGTH = 10


def build_employer_profiles(jobs: DataFrame) -> DataFrame:
    """Summarise current jobs per employer: job count, city count, median salary and top skill."""
    with_employer = jobs.withColumn("employer", normalise_employer_name(col("company")))
    columns = ("employer", "location_clean", SALARY, "skill_list")
    current = get_current_jobs(with_employer, *columns).select(*columns)
    employer_jobs = materialize(current.dropna(subset=["employer"]), "hiring")
    job_counts = employer_jobs.groupBy("employer").agg(
        count("*").alias("jobs"), count_distinct("location_clean").alias("locations")
    )
    top_skills = (
        explode_skills(employer_jobs, "employer")
        .groupBy("employer", "skill")
        .count()
        .groupBy("employer")
        .agg(min_by("skill", struct(-col("count"), "skill")).alias("top_skill"))
    )
    medians = compute_median_salaries(employer_jobs, "employer")
    return job_counts.join(medians, "employer", "left").join(
        top_skills, "employer", "left"
    )


def cluster_employer_names(postings: DataFrame) -> DataFrame:
    """Map each employer name to a canonical name, the most frequent variant in its cluster.

    Clusters are connected components of names that differ by legal suffix or by a single edit.
    """
    suffix_pattern = f"(?:{'|'.join(map(re.escape, LEGAL_SUFFIXES))})\\z"
    name_counts = (
        postings.groupBy("company")
        .count()
        .groupBy(normalise_employer_name(col("company")).alias("employer"))
        .agg(F.sum("count").alias("postings"))
        .withColumn("stem", regexp_replace("employer", suffix_pattern, ""))
    )
    variants = materialize(name_counts, "spellings").dropna(subset=["employer"])
    long_stems = variants.select("stem").filter(length("stem") >= MIN_FUZZY_LENGTH)
    edges = build_one_edit_edges(materialize(long_stems.distinct(), "stems"), "stem")
    clustered = with_component(variants, "stem", edges)
    most_common = min_by("employer", struct(-col("postings"), "employer")).alias(
        "canonical"
    )
    canonical = Lookup.of(
        clustered.groupBy("component").agg(most_common), "canonical-names"
    )
    return canonical.join(clustered, ["component"]).select(
        "employer", "canonical", "postings"
    )


def repost_groups(postings: DataFrame) -> DataFrame:
    """Return each URL with the minimum URL and size of its repost group.

    Groups are connected components of URLs that differ only in their query string or share an
    employer and a full description. Only text fingerprints are shuffled, and components are
    computed on numeric ids rather than URLs.
    """
    description = col("job_description")
    content = concat(normalise_employer_name(col("company")), lit("\n"), description)
    content_hash = when(
        length(description) >= MIN_DESCRIPTION_LENGTH, fingerprint(content)
    )
    url_hashes = postings.select("job_url", content_hash.alias("wording")).distinct()
    # Materialize so the generated ids stay stable across task retries.
    nodes = materialize(
        url_hashes.withColumn("node", monotonically_increasing_id()), "wordings"
    )
    base_url_hash = fingerprint(strip_query_string(col("job_url")))
    match_keys = nodes.select(
        "node", explode(array(base_url_hash, "wording")).alias("trait")
    ).dropna()
    components = with_component(
        nodes.drop("wording"), "node", build_star_edges(match_keys, "trait", "node")
    )
    clustered = materialize(
        components.select("job_url", "component").distinct(), "linked-urls"
    )

    group_size = col("group_size")
    groups = clustered.groupBy("component").agg(
        F.min("job_url").alias("group_url"), count("*").alias("group_size")
    )
    repost_lookup = Lookup.of(groups.filter(group_size > 1), "repost-groups")
    return repost_lookup.join(clustered, ["component"], "left").select(
        "job_url",
        coalesce("group_url", "job_url").alias("group_url"),
        coalesce(group_size, lit(1)).alias("group_size"),
    )


def compute_vacancy_skill_demand(jobs: DataFrame) -> DataFrame:
    """Count the scrapes, URLs and repost groups that ever required each modelled skill.

    ``overcount`` is the factor by which a report over all scrapes inflates the skill's demand.
    """
    flags = get_column_names(SCORED_SKILLS)
    per_url = jobs.groupBy("job_url").agg(*[F.sum(flag).alias(flag) for flag in flags])
    count_exprs = [
        expr(f"struct(sum({flag}) AS scrapes, count_if({flag} > 0) AS urls) AS {flag}")
        for flag in flags
    ]
    per_vacancy = (
        per_url.join(repost_groups(jobs), "job_url")
        .groupBy("group_url")
        .agg(*count_exprs)
    )
    rows = [
        struct(
            lit(skill.label).alias("skill"),
            F.sum(f"{skill.column}.scrapes").alias("scrapes"),
            F.sum(f"{skill.column}.urls").alias("advertisements"),
            count_if(col(f"{skill.column}.urls") > 0).alias("vacancies"),
        )
        for skill in SCORED_SKILLS
    ]
    demand = (
        per_vacancy.agg(array(*rows).alias("skills")).select(inline("skills")).fillna(0)
    )
    return demand.withColumn("overcount", try_divide("scrapes", "vacancies"))


def estimate_vacancy_lifetimes(jobs: DataFrame, grace_days: int = 14) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of repost groups over ``days``, per level.

    A vacancy scraped within ``grace_days`` of the latest scrape date may still be open, so it is
    right-censored: at risk for its observed duration, but not counted as closed.
    """
    urls = get_current_jobs_with_first_seen(jobs, "experience_level").join(
        repost_groups(jobs), "job_url"
    )
    vacancies = merge_current(urls.withColumn("job_url", col("group_url")))
    last_seen = utc_date(col("scraped_at"))
    days = datediff(last_seen, utc_date(col("first_scraped_at"))).alias("days")
    durations = checkpoint(
        aggregate_job_weights(
            vacancies, "experience_level", days, last_seen.alias("last_seen")
        )
    )

    days_since_seen = datediff(durations.agg(F.max("last_seen")).scalar(), "last_seen")
    outcomes = durations.withColumn("is_closed", days_since_seen > grace_days)
    counts = outcomes.groupBy("experience_level", "days").agg(
        job_count(outcomes, col("is_closed")).alias("closed"),
        job_count(outcomes, ~col("is_closed")).alias("still_open"),
    )
    window = Window.partitionBy("experience_level")
    at_risk = F.sum(col("closed") + col("still_open")).over(
        window.orderBy(desc("days"))
    )
    survival = product(1 - col("closed") / col("at_risk")).over(window.orderBy("days"))
    return counts.withColumn("at_risk", at_risk).select(
        "experience_level",
        "days",
        "at_risk",
        "closed",
        "still_open",
        survival.alias("survival"),
    )

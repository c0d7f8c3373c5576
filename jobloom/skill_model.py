"""Layered skill model defining the skill flags and the scores they are summed into."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Skill:
    """A modelled skill.

    Its flag is set when any of a job's skills contains a keyword as a substring. If ``exact`` is
    true, the skill must equal a keyword.
    """

    label: str
    column: str
    keywords: tuple[str, ...]
    exact: bool = False


@dataclass(frozen=True)
class Layer:
    """A group of skills whose flags are summed into the score ``column``."""

    column: str
    skills: tuple[Skill, ...]


SQL = Skill("SQL", "has_sql", ("sql",))
PYTHON = Skill("Python", "has_python", ("python",))
EXCEL = Skill("Excel", "has_excel", ("excel",))
POWER_BI = Skill("Power BI", "has_power_bi", ("power bi",))
TABLEAU = Skill("Tableau", "has_tableau", ("tableau",))
MACHINE_LEARNING = Skill(
    "Machine Learning", "has_machine_learning", ("machine learning",)
)
STATISTICS = Skill("Statistics", "has_statistics", ("statistics",))
AWS = Skill("AWS", "has_aws", ("aws",))
AZURE = Skill("Azure", "has_azure", ("azure",))
DATA_VISUALIZATION = Skill(
    "Data visualization",
    "has_data_visualization",
    ("visualization", "dashboard", "reporting"),
)
DATA_ANALYSIS = Skill(
    "Data Analysis", "has_data_analysis", ("data analysis",), exact=True
)
DATA_ROLE = Skill(
    "Data role", "is_data_role", ("data analysis", "analytics", "data analyst")
)

CORE = Layer("core_tools_score", (SQL, PYTHON, EXCEL))
BI = Layer("bi_tools_score", (POWER_BI, TABLEAU))
ADVANCED = Layer("advanced_score", (MACHINE_LEARNING, STATISTICS))
CLOUD = Layer("cloud_score", (AWS, AZURE))
LAYERS = (CORE, BI, ADVANCED, CLOUD)

MAIN_TOOLS = CORE.skills + BI.skills
COMBO_TOOLS = (SQL, PYTHON, POWER_BI)
SALARY_TOOLS = (SQL, PYTHON, POWER_BI, TABLEAU)
SCORED_SKILLS = MAIN_TOOLS + ADVANCED.skills + CLOUD.skills
FLAGGED_SKILLS = SCORED_SKILLS + (DATA_VISUALIZATION, DATA_ANALYSIS)

# (alias, canonical name) pairs, matched against whole skill tokens.
ALIASES = (
    ("data analyst", "data analysis"),
    ("data analytics", "data analysis"),
    ("analytics", "data analysis"),
    ("bi", "power bi"),
)

# Page boilerplate that gets scraped along with the skill links.
JUNK_PHRASES = (
    "review",
    "terms & conditions",
    "terms and conditions",
    "employer home",
    "notices",
    "website",
    "http",
)


@dataclass(frozen=True)
class SkillModel:
    """Skill configuration for the cleaning stage. Pass a custom model for other occupations."""

    flags: tuple[Skill, ...] = (DATA_ROLE, *FLAGGED_SKILLS)
    layers: tuple[Layer, ...] = LAYERS
    aliases: tuple[tuple[str, str], ...] = ALIASES
    junk_phrases: tuple[str, ...] = JUNK_PHRASES


DEFAULT_MODEL = SkillModel()


def get_column_names(items: tuple[Skill, ...] | tuple[Layer, ...]) -> list[str]:
    """Return the flag column name of each skill or the score column name of each layer."""
    return [item.column for item in items]

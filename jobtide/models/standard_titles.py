"""Normalise free-text English or Italian job titles to a standard role and seniority.

A role consists of an occupation and, usually, a field. English puts the field first (*Data Engineer*)
and Italian last (*Ingegnere dei Dati*). Small synonym maps give the common ones a canonical name.
Unmapped terms are preserved so that different jobs are never merged: an unknown field is kept with
its occupation, and a title without a known occupation becomes its own role.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    get,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    str_to_map,
    transform,
    try_element_at,
    when,
)

from jobtide.defaults import RANKING_SIZE
from jobtide.functions.aggregates import sum_if
from jobtide.functions.text import blank_to_null, split_words
from jobtide.market.postings import read_cleaned
from jobtide.operators.cleaning import filter_dated_postings
from jobtide.operators.projection import with_computed_once
from jobtide.operators.ranking import rank_counts

SynonymMap = Mapping[str, tuple[str, ...]]

# Fallback role for titles that contain no job name.
OTHER_ROLE = "Other"
NO_SENIORITY = "unspecified"

# Each synonym map goes from a canonical name to its lower-cased synonyms.
OCCUPATIONS: SynonymMap = {
    "Administrator": ("administrator", "admin", "amministratore"),
    "Analyst": ("analyst", "analista"),
    "Architect": ("architect", "architetto"),
    "Consultant": ("consultant", "consulente"),
    "Designer": ("designer", "progettista"),
    "Developer": ("developer", "sviluppatore", "sviluppatrice"),
    "Engineer": ("engineer", "ingegnere", "ingegnera"),
    "Manager": ("manager", "responsabile", "capo"),
    "Operator": ("operator", "operatore", "operatrice"),
    "Scientist": ("scientist", "scienziato", "scienziata"),
    "Specialist": ("specialist", "specialista", "expert", "esperto", "esperta"),
    "Steward": ("steward",),
    "Technician": ("technician", "tecnico"),
    "Tester": ("tester",),
}
FIELDS: SynonymMap = {
    "AI": ("ai", "artificial intelligence", "intelligenza artificiale"),
    "Analytics": ("analytics",),
    "Backend": ("backend", "back end"),
    "BI": ("bi", "business intelligence"),
    "Business": ("business", "funzionale"),
    "Civil": ("civil", "civile"),
    "Cloud": ("cloud",),
    "Data": ("data", "dati", "big data"),
    "Data Governance": ("data governance", "governance dati"),
    "Data Quality": ("data quality", "qualità dati", "qualità dei dati"),
    "Data Science": ("data science",),
    "Database": ("database", "basi di dati"),
    "DevOps": ("devops",),
    "Electrical": ("electrical", "elettrico"),
    "Financial": ("financial", "finance", "finanziario"),
    "Frontend": ("frontend", "front end"),
    "Full Stack": ("full stack", "fullstack"),
    "HR": ("hr", "human resources", "risorse umane"),
    "IT": ("it", "ict", "informatico"),
    "Laboratory": ("laboratory", "lab", "laboratorio"),
    "Lead Generation": ("lead generation",),
    "Machine Learning": ("machine learning", "ml"),
    "Marketing": ("marketing",),
    "Mechanical": ("mechanical", "meccanico"),
    "MLOps": ("mlops",),
    "Network": ("network", "rete", "reti"),
    "Product": ("product", "prodotto"),
    "Project": ("project", "progetto"),
    "QA": ("qa", "quality assurance"),
    "Reporting": ("reporting", "reportistica"),
    "Research": ("research",),
    "Risk": ("risk", "rischio", "rischi"),
    "Sales": ("sales", "vendite", "commerciale"),
    "Security": ("security", "cybersecurity", "sicurezza"),
    "Software": ("software",),
    "Store": ("store", "shop", "negozio", "punto vendita"),
    "System": ("system", "systems", "sistema", "sistemi"),
    "Tax": ("tax", "fiscale"),
    "Warehouse": ("warehouse", "magazzino"),
    "Web": ("web",),
}
# Terms that identify a complete role, regardless of the surrounding words.
STANDALONE_ROLES: SynonymMap = {
    "Accountant": ("accountant", "contabile", "ragioniere", "ragioniera"),
    "Cook": ("cuoco", "cuoca"),
    "Database Administrator": ("dba",),
    "Driver": ("autista",),
    "Electrician": ("elettricista",),
    "Maintenance Technician": ("manutentore",),
    "Nurse": ("infermiere", "infermiera"),
    "Product Owner": ("product owner",),
    "Quantitative Modeller": ("quantitative modeller", "quantitative modeler"),
    "Research Scientist": ("researcher", "ricercatore", "ricercatrice"),
    "Sales Assistant": (
        "commesso",
        "commessa",
        "addetto vendite",
        "addetto alle vendite",
    ),
    "Software Developer": ("programmer", "programmatore", "programmatrice"),
    "Statistician": ("statistician", "statistico"),
    "System Administrator": ("sysadmin", "sistemista"),
    "Warehouse Worker": ("magazziniere", "magazziniera"),
}
SENIORITIES: SynonymMap = {
    "intern": (
        "intern",
        "internship",
        "trainee",
        "stage",
        "stagista",
        "tirocinio",
        "tirocinante",
    ),
    "junior": (
        "junior",
        "jr",
        "graduate",
        "entry level",
        "neolaureato",
        "neolaureata",
        "apprendista",
    ),
    "senior": ("senior", "sr"),
    "lead": ("lead", "principal", "team lead", "team leader"),
}
# Job names that start with a seniority keyword, and stop words that describe the advert rather than the job.
SENIORITY_EXCLUSIONS = ("lead generation", "senior care", "stage manager")
TITLE_STOP_WORDS = (
    "cercasi",
    "cerchiamo",
    "urgente",
    "wanted",
    "freelance",
    "full time",
    "part time",
    "remote",
    "remoto",
)

# Delimiters that separate the job name from skills, locations, contract terms or a reference number.
_SEPARATOR = r"\s[-–—]\s|[(),;:|\\\"\n\[\]]|<[^>]*>|\br[ei]f\."
_PREPOSITIONS = "di|dei|del|della|delle|in|of"


def with_standard_title(df: DataFrame) -> DataFrame:
    """Add the first ``role`` and ``seniority`` found in ``title``. Requires no shuffle."""
    seniority_pattern = rf"(?<![^ ])(?!{'|'.join(SENIORITY_EXCLUSIONS)})({_build_synonym_regex(SENIORITIES)})(?![^ ])"
    with_job_name = with_computed_once(
        df, "_name", _extract_job_name(lower("title"), seniority_pattern)
    )
    seniority = _lookup_canonical_name(
        SENIORITIES,
        regexp_extract(_normalise_text(lower("title")), seniority_pattern, 1),
    )
    standard_columns = {
        "role": _extract_role(col("_name")),
        "seniority": coalesce(seniority, lit(NO_SENIORITY)),
    }
    return with_job_name.withColumns(standard_columns).drop("_name")


def build_title_dictionary(cleaned: DataFrame) -> DataFrame:
    """Return each distinct title with its standard role, seniority and posting count."""
    titles = cleaned.groupBy("title").agg(count("*").alias("postings"))
    return with_standard_title(titles).select("title", "role", "seniority", "postings")


def rank_roles(cleaned: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Rank the most common standard roles, excluding titles with no job name."""
    # Filtering on the role directly would be pushed down to the scan and evaluated for every posting.
    recognised_count = F.sum(when(col("role") != OTHER_ROLE, col("postings")))
    return rank_counts(
        build_title_dictionary(cleaned)
        .groupBy("role")
        .agg(recognised_count.alias("count"))
        .dropna(),
        "role",
        size,
    )


def compute_monthly_role_demand(cleaned: DataFrame) -> DataFrame:
    """Return the posting count, seniority breakdown and monthly share for each month and standard role."""
    titles = with_standard_title(
        filter_dated_postings(cleaned).groupBy("month", "title").count()
    )
    seniority_counts = [
        sum_if(col("seniority") == level, "count").alias(level) for level in SENIORITIES
    ]
    roles = titles.groupBy("month", "role").agg(
        F.sum("count").alias("postings"), *seniority_counts
    )
    return roles.withColumn(
        "share", col("postings") / F.sum("postings").over(Window.partitionBy("month"))
    )


def _extract_job_name(title: Column, seniority_pattern: str) -> Column:
    """Return the first non-empty title segment after removing seniority keywords, stop words and gender suffixes."""
    segments = split(regexp_replace(title, r"/(?:a|e|trice)\b", ""), _SEPARATOR)
    noise_pattern = (
        rf"{seniority_pattern}|(?<![^ ])(?:{'|'.join(TITLE_STOP_WORDS)})(?![^ ])"
    )
    names = transform(
        segments,
        lambda segment: _normalise_text(
            regexp_replace(_normalise_text(segment), noise_pattern, "")
        ),
    )
    return get(array_remove(names, ""), 0)


def _extract_role(job_name: Column) -> Column:
    """Derive the standard role from a job name.

    The field is all the text before the occupation or, failing that, the known field or single word after it.
    """
    occupation_pattern = _build_synonym_regex({**OCCUPATIONS, **STANDALONE_ROLES})
    pattern = f"^(?:(.+?) )??({occupation_pattern})s?(?:(?: (?:{_PREPOSITIONS}))? ({_build_synonym_regex(FIELDS)}|[^ ]+))?(?![^ ])"
    prefix, occupation, suffix = (
        blank_to_null(regexp_extract(job_name, pattern, group)) for group in (1, 2, 3)
    )
    field = coalesce(prefix, suffix)
    canonical_occupation = _lookup_canonical_name(OCCUPATIONS, occupation)
    role_with_field = concat(
        coalesce(_lookup_canonical_name(FIELDS, field), _to_title_case(field)),
        lit(" "),
        canonical_occupation,
    )
    return coalesce(
        _lookup_canonical_name(STANDALONE_ROLES, occupation),
        role_with_field,
        canonical_occupation,
        _to_title_case(job_name),
        lit(OTHER_ROLE),
    )


def _normalise_text(text: Column) -> Column:
    return array_join(split_words(text), " ")


def _to_title_case(name: Column) -> Column:
    return replace(initcap(name), lit(" Of "), lit(" of "))


def _build_synonym_regex(synonym_map: SynonymMap) -> str:
    """Build a regex alternation of all synonyms, ordered so that the longest match takes precedence."""
    return "|".join(
        sorted(
            (synonym for synonyms in synonym_map.values() for synonym in synonyms),
            key=len,
            reverse=True,
        )
    )


def _lookup_canonical_name(synonym_map: SynonymMap, term: Column) -> Column:
    entries = ",".join(
        f"{synonym}:{name}"
        for name, synonyms in synonym_map.items()
        for synonym in synonyms
    )
    return try_element_at(str_to_map(lit(entries)), term)


def canonical_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard role and seniority of every distinct stored title."""
    return build_title_dictionary(read_cleaned(spark, data_dir))


def top_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most requested roles, regardless of title wording or language."""
    return rank_roles(read_cleaned(spark, data_dir))


def role_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly demand and seniority breakdown for each role."""
    return compute_monthly_role_demand(read_cleaned(spark, data_dir))

"""Default rule parameters of the curation jobs.

Every job takes these as keyword arguments, so a team can tune the rules
without touching code.  The values below are the defaults the rules are
specified with; keep them in natural order.
"""

from __future__ import annotations

# Keyword lexicons: term -> weight.  Terms match as raw, lower-case substrings;
# a trailing space is part of the term.
AI_TERMS: dict[str, int] = {
    "ai engineer": 4,
    "llm": 4,
    "large language model": 4,
    "machine learning": 3,
    "ml engineer": 3,
    "deep learning": 3,
    "nlp": 3,
    "natural language processing": 3,
    "computer vision": 3,
    "applied scientist": 3,
    "cv model": 2,
    "recommendation": 2,
    "recommender": 2,
    "algorithm engineer": 2,
    "data intelligence": 2,
    "rag": 2,
    "fine-tuning": 2,
    "finetuning": 2,
    "transformer": 2,
    "multimodal": 2,
    "pytorch": 1,
    "tensorflow": 1,
}

CAMPUS_TERMS: dict[str, int] = {
    "new grad": 3,
    "intern": 2,
    "internship": 2,
    "graduate": 2,
    "campus": 2,
    "university": 2,
    "student": 2,
    "fellow": 2,
    "fellowship": 2,
    "apprentice": 2,
}

NEGATIVE_TERMS: dict[str, int] = {
    "manager": 5,
    "director": 5,
    "head of": 5,
    "counsel": 5,
    "attorney": 5,
    "qa engineer": 4,
    "test engineer": 4,
    "sre": 4,
    "devops": 4,
    "sales": 4,
    "account executive": 4,
    "business development": 4,
    "staff ": 4,
    "senior ": 4,
    "sr.": 4,
    "principal": 4,
    "lead ": 4,
    "backend engineer": 3,
    "frontend engineer": 3,
    "full stack engineer": 3,
}

LEXICONS: dict[str, dict[str, int]] = {
    "ai": AI_TERMS,
    "campus": CAMPUS_TERMS,
    "negative": NEGATIVE_TERMS,
}

# Classifier thresholds and title bonuses.
CLASSIFY_TITLE_AI_BONUS = 2
CLASSIFY_TITLE_CAMPUS_BONUS = 2
CLASSIFY_MIN_AI = 3
CLASSIFY_MIN_CAMPUS_WITH_BONUS = 2
CLASSIFY_MAX_NEGATIVE = 2
CLASSIFY_MIN_SCORE = 6
NEGATIVE_REASON_PREFIX = "rejected due to negative role signals: "
NO_SIGNAL_REASON = "no strong signal found"

# Feed pre-filter title bonuses.
PREFILTER_TITLE_AI_BONUS = 6
PREFILTER_TITLE_CAMPUS_BONUS = 8

# Skill tag catalog: tag -> keywords, in output (code point) order.
TECH_TAG_CATALOG: dict[str, list[str]] = {
    "CV": ["computer vision", "image", "vision model", "cv"],
    "DL": ["deep learning", "neural network", "pytorch", "tensorflow"],
    "Data": ["sql", "spark", "pandas", "etl", "data pipeline"],
    "LLM": ["llm", "large language model", "gpt", "rag", "prompt"],
    "ML": ["machine learning", "supervised learning", "model training"],
    "MLOps": ["mlops", "model deployment", "inference", "airflow", "kubeflow"],
    "NLP": ["nlp", "natural language processing", "text classification"],
    "Python": ["python"],
    "Recommendation": ["recommendation", "ranking", "retrieval"],
}

# Words that mark a requirement line or sentence, and the summary length cap.
REQUIREMENT_HINTS: list[str] = [
    "require",
    "experience",
    "proficiency",
    "familiar",
    "knowledge",
    "python",
    "machine learning",
    "deep learning",
    "llm",
    "nlp",
    "vision",
    "sql",
]
MAX_SUMMARY_CHARS = 320

# Legal-form words dropped from company names in the identity key.
COMPANY_SUFFIXES: list[str] = ["inc", "llc", "ltd", "corp", "corporation", "co"]

# Configured source domains, in configured order.
GREENHOUSE_SOURCE = "job-boards.greenhouse.test"
LEVER_SOURCE = "jobs.lever.test"
ASHBY_SOURCE = "jobs.ashbyhq.test"
SOURCE_DOMAINS: list[str] = [GREENHOUSE_SOURCE, LEVER_SOURCE]
GREENHOUSE_SUFFIX = "greenhouse.test"
SEARCH_REDIRECT_HOST = "duckduckgo.test"

# Site profiles of posting pages, tried in this order.  ``match`` is how the
# page URL selects the profile; each field lists CSS selectors, first match wins.
SITE_PROFILES: dict[str, dict] = {
    "greenhouse": {
        "source": GREENHOUSE_SOURCE,
        "title": ["h1.app-title", "h1", ".header h1"],
        "company": [".company-name", ".app-title + div", ".company"],
        "location": [".location", ".app-location", "[data-qa=job-location]"],
        "description": ["#content", "#app-body", "main", "body"],
    },
    "lever": {
        "source": LEVER_SOURCE,
        "title": [".posting-headline h2", ".posting-headline", "h1"],
        "company": [".main-header-text h3", ".posting-categories + div", ".company"],
        "location": [".posting-categories .sort-by-location", ".sort-by-location", ".location"],
        "description": [".content", ".posting", "main", "body"],
    },
    "ashby": {
        "source": ASHBY_SOURCE,
        "title": ["h1", "[data-testid=job-title]"],
        "company": ["[data-testid=company-name]", ".ashby-job-posting-company"],
        "location": ["[data-testid=job-location]", ".ashby-job-posting-location"],
        "description": ["main", "[data-testid=job-description]", "body"],
    },
}
NO_PARSER_ERROR = "no parser for url"

# Search grid: role keywords by tier (cumulative) and campus terms.
ROLE_TIERS: list[list[str]] = [
    ["AI Engineer", "Machine Learning Engineer", "LLM Engineer", "NLP Engineer"],
    ["Applied Scientist", "Computer Vision Engineer", "Deep Learning Engineer", "Algorithm Engineer"],
    ["Recommendation Engineer", "Data Intelligence Engineer", "ML Research Engineer", "AI Research Engineer"],
]
CAMPUS_KEYWORDS: list[str] = [
    "intern",
    "internship",
    "new grad",
    "graduate",
    "campus",
    "university",
    "student",
]
# Aliases applied to suggested campus terms before validation.
CAMPUS_ALIASES: dict[str, str] = {
    "new graduate": "new grad",
    "new graduates": "new grad",
    "interns": "intern",
    "internships": "internship",
    "students": "student",
    "universities": "university",
    "campus hire": "campus",
}

# Search and run limits.
RESULTS_PER_QUERY = 10
QUERIES_PER_BATCH = 4
TARGET_COUNT = 50
MAX_BATCHES = 10
MAX_IDLE_BATCHES = 3
ESCALATE_BELOW_ACCEPTED = 2
ESCALATE_BELOW_DISCOVERED = 8

# Export columns.
CSV_COLUMNS: list[str] = [
    "title",
    "company",
    "location",
    "salary",
    "tech_tags",
    "requirements",
    "source",
    "job_url",
]
JSON_COLUMNS: list[str] = [
    "title",
    "company",
    "location",
    "salary",
    "tech_tags",
    "requirements",
    "source",
    "job_url",
    "match_score",
    "match_reason",
    "description",
]

"""Schemas and key columns of the input tables."""

RAW_FIELDS = ["id", "title", "company", "location", "created", "redirect_url"]
RAW_RECORD = ", ".join(f"{name} string" for name in RAW_FIELDS)

# Rows with the same key are duplicates; sorting by the key gives arrival order.
PAGE_KEY = ["run_id", "query_rank", "page"]
HIT_KEY = [*PAGE_KEY, "pos"]
RECORD_KEY = ["file_id", "record_no"]
# Load order for staged files. Numbered files have a null time and name, so they sort first.
FILE_ORDER = ["file_time", "file_name", "file_id"]

# Posting columns that come from the ad itself.
CONTENT = ["title", "company", "location", "url", "posted_at"]
REPORT_COLUMNS = ["source", "ad_id", *CONTENT, "created_at"]
POSTING_COLUMNS = ["id", *REPORT_COLUMNS]

SEARCH_RESULT = (
    "struct<id: string, title: string, company: struct<display_name: string>, "
    "location: struct<display_name: string>, created: string, redirect_url: string>"
)

_FETCH = "run_id bigint, fetched_at timestamp_ntz, landed_at timestamp_ntz"

SEARCH_PAGES = f"{_FETCH}, country string, query string, query_rank bigint, page bigint, status int, body string"
SEARCH_HITS = (
    f"{_FETCH}, query string, query_rank bigint, page bigint, pos bigint, {RAW_RECORD}"
)
JOB_POSTINGS = (
    "id bigint, source string, ad_id bigint, title string, company string, location string, "
    "url string, posted_at date, created_at timestamp_ntz"
)

TABLES = {
    "search_pages": SEARCH_PAGES,
    "search_hits": SEARCH_HITS,
    "staging_records": "file_id bigint, record_no bigint, staged_at timestamp_ntz, csv_text string",
    "job_postings": JOB_POSTINGS,
    "role_labels": "ad_id bigint, role_family string",
    "title_labels": "label_id bigint, title string, role string, seniority string",
    "region_terms": "region_name string, term string",
    "skill_terms": "skill string, term string",
}

"""Default settings. Functions take them as parameters, so a caller can override each one."""

from datetime import datetime

# Job board pagination: results per full page, and the maximum page number a collector fetches.
PAGE_SIZE = 50
MAX_PAGES = 300

# Source label applied to loaded rows.
SOURCE = "board_it"

# Country and province prefixes in Italian locations, and keywords for the focus region.
COUNTRY_PREFIX = "Italia"
PROVINCE_PREFIX = "Provincia di "
FOCUS_REGION = ("Rome", "Roma", "Lazio")

# Market report limits, and the month label for postings with no date.
RANKING_SIZE = 15
SUMMARY_LIST_SIZE = 10
TREND_DAYS = 90
MISSING_DATE_LABEL = "NaT"

# For reproducibility, reports never read the system clock. The as-of time defaults to the
# stored table's snapshot time, or to the end of the subsequent feed.
REPORT_TIME = datetime(2024, 3, 31, 12)
REFRESH_TIME = datetime(2024, 4, 30, 12)

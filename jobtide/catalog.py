"""Query registry. Each query takes a SparkSession and an input directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobtide.estimates import ages, distinct, phrases
from jobtide.feed import history, hits, listings, pages, reconcile, staged
from jobtide.market import (
    companies,
    rankings,
    salaries,
    skills,
    summary,
    table_quality,
    trends,
)
from jobtide.matching import employers, places, reposts, titles, vacancies
from jobtide.models import (
    city_demand,
    long_listings,
    role_families,
    standard_titles,
    title_clusters,
)
from jobtide.plans import (
    backlog,
    database,
    exports,
    ingest,
    load,
    month_folders,
    quarantine,
    rebuild,
    refresh,
    report,
)
from jobtide.streaming import alerts, daily_load, drop_folder, market, monitors, spells

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        refresh.market_refresh_end_to_end,
        ingest.ingest_pages_to_staging,
        load.load_staging_files,
        report.publish_market_report,
        exports.export_cleaned_postings,
        exports.export_summary_kpis,
        database.load_into_database,
        backlog.resume_interrupted_loads,
        rebuild.rebuild_table_as_of,
        quarantine.quarantine_rejected_records,
        month_folders.refresh_month_folders,
        alerts.stream_new_regional_ads,
        daily_load.stream_daily_load,
        drop_folder.stream_drop_folder,
        market.stream_daily_trend,
        market.stream_top_companies,
        monitors.stream_fetch_health,
        monitors.stream_term_completion,
        monitors.stream_reject_rates,
        spells.stream_listing_spells,
        companies.monthly_company_leaders,
        companies.company_profiles,
        companies.employer_concentration,
        companies.company_cohort_retention,
        companies.company_volume_spikes,
        rankings.top_cities,
        rankings.top_provinces,
        rankings.top_companies,
        rankings.top_titles,
        rankings.top_titles_per_city,
        rankings.rising_and_falling_titles,
        salaries.salary_benchmarks,
        skills.skill_demand_by_month,
        skills.skill_pair_lift,
        summary.geo_month_totals,
        summary.kpi_history,
        table_quality.postings_column_profile,
        table_quality.discovery_lag_by_month,
        trends.jobs_by_month,
        trends.daily_trend,
        trends.regional_trend,
        trends.all_region_trends,
        trends.city_monthly_growth,
        history.posting_version_history,
        hits.dedup_first_arrival,
        hits.length_violations,
        hits.run_funnel,
        hits.page_depth_yield,
        hits.upsert_change_set,
        listings.daily_listing_churn,
        listings.listing_survival_curve,
        listings.search_term_overlap,
        pages.page_result_counts,
        pages.failed_runs,
        pages.flatten_search_results,
        pages.response_field_drift,
        reconcile.reconcile_sources,
        staged.preview_staging_files,
        staged.latest_typed_records,
        staged.load_quality_counts,
        employers.company_alias_groups,
        employers.top_employers,
        places.place_hierarchy,
        reposts.repost_detection,
        titles.near_duplicate_titles,
        vacancies.duplicate_vacancy_groups,
        vacancies.vacancies_by_month,
        ages.approx_listing_age_quantiles,
        distinct.approx_distinct_companies,
        distinct.approx_active_ads,
        phrases.approx_frequent_title_phrases,
        city_demand.forecast_city_demand,
        long_listings.predict_long_listings,
        role_families.classify_role_family,
        standard_titles.canonical_job_titles,
        standard_titles.top_roles,
        standard_titles.role_demand_by_month,
        title_clusters.cluster_job_titles,
    )
}

"""Reference SQL of the jobs, for DuckDB over the input tables registered as views.

The statements live beside the jobs they describe; this module only gathers them by job
name. They state what a job returns in a second engine and serve as its test.
"""

from trafficlens.plans import dispatch, feed, reports, trends
from trafficlens.sources import cache


def oracle_queries() -> dict[str, str]:
    return {
        "ingest_funnel": feed.INGEST_FUNNEL_SQL,
        "data_quality_report": feed.DATA_QUALITY_SQL,
        "late_arrivals": feed.LATE_ARRIVALS_SQL,
        "exact_duplicate_tickets": feed.EXACT_DUPLICATES_SQL,
        "offence_phrase_counts": feed.OFFENCE_PHRASES_SQL,
        "station_monthly_workload": feed.STATION_WORKLOAD_SQL,
        "two_wheeler_share_by_hour": feed.TWO_WHEELER_BY_HOUR_SQL,
        "repeat_offenders": feed.REPEAT_OFFENDERS_SQL,
        "device_daily_activity": feed.DEVICE_DAILY_SQL,
        "dedupe_violations": feed.CURRENT_RECORDS_SQL,
        "validate_requests": dispatch.VALIDATE_REQUESTS_SQL,
        "tdi_speed_bands": reports.TDI_SPEED_BANDS_SQL,
        "load_context_cache": cache.LOAD_CONTEXT_CACHE_SQL,
        "approx_top_cells": trends.TOP_CELLS_SQL,
    }

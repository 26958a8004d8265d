"""Each query over the stored tables against its reference SQL, run by DuckDB."""

from __future__ import annotations

import pytest

from cartwheel.plans import cleaning, enrichment
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (cleaning.dedup_events, cleaning.DEDUP_EVENTS_SQL),
    (cleaning.previous_event_time, cleaning.PREVIOUS_EVENT_TIME_SQL),
    (cleaning.gap_seconds, cleaning.GAP_SECONDS_SQL),
    (cleaning.near_duplicate_pairs, cleaning.NEAR_DUPLICATE_PAIRS_SQL),
    (cleaning.exact_duplicate_groups, cleaning.EXACT_DUPLICATE_GROUPS_SQL),
    (cleaning.dedup_report, cleaning.DEDUP_REPORT_SQL),
    (cleaning.dedup_verdict, cleaning.DEDUP_VERDICT_SQL),
    (cleaning.violation_preview, cleaning.VIOLATION_PREVIEW_SQL),
    (cleaning.dedup_removed_by_month, cleaning.DEDUP_REMOVED_BY_MONTH_SQL),
    (cleaning.cross_month_repeats, cleaning.CROSS_MONTH_REPEATS_SQL),
    (cleaning.project_columns, cleaning.PROJECT_COLUMNS_SQL),
    (cleaning.table_counts, cleaning.TABLE_COUNTS_SQL),
    (cleaning.union_report, cleaning.UNION_REPORT_SQL),
    (cleaning.late_rows_by_month, cleaning.LATE_ROWS_BY_MONTH_SQL),
    (cleaning.dedup_enriched_events, enrichment.DEDUP_ENRICHED_EVENTS_SQL),
    (cleaning.session_funnel, cleaning.SESSION_FUNNEL_SQL),
    (cleaning.repeats_by_day, cleaning.REPEATS_BY_DAY_SQL),
    (enrichment.one_row_per_key, enrichment.ONE_ROW_PER_KEY_SQL),
    (enrichment.left_join_items, enrichment.LEFT_JOIN_ITEMS_SQL),
    (enrichment.match_rate, enrichment.MATCH_RATE_SQL),
    (enrichment.enrichment_report, enrichment.ENRICHMENT_REPORT_SQL),
    (enrichment.enriched_sample, enrichment.ENRICHED_SAMPLE_SQL),
    (enrichment.item_conflicts, enrichment.ITEM_CONFLICTS_SQL),
    (enrichment.join_hit_rate, enrichment.JOIN_HIT_RATE_SQL),
    (enrichment.unmatched_products, enrichment.UNMATCHED_PRODUCTS_SQL),
    (enrichment.filter_rows, enrichment.FILTER_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), duck(folder), sql)

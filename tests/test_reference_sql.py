"""Every job with reference SQL returns exactly what the SQL returns, in DuckDB.

The comparison runs on the sf0.001 tables and on the ``odd`` copy, whose
nulls, repeated rows and repeated keys exercise the cleaning rules.
"""

from __future__ import annotations

import pytest

from lotledger.operators import catalog, clean, extract, invariants, kpi, market, merge, regions, replay, sale_states, stage
from lotledger.plans import history, inventory, pages, snapshots
from lotledger.sources import crawl_files
from lotledger.streaming import live_stock
from tests.conftest import data_dir, duck, rows

MERGE_SQL = merge.sql_for(stage.STAGE_SQL_PREFIX)

CASES = [
    (inventory.sold_catalog, catalog.SOLD_CATALOG_SQL),
    (inventory.available_catalog, catalog.AVAILABLE_CATALOG_SQL),
    (inventory.catalog_brand_model, catalog.CATALOG_BRAND_MODEL_SQL),
    (inventory.brand_count_window, catalog.BRAND_COUNT_WINDOW_SQL),
    (inventory.model_count_window, catalog.MODEL_COUNT_WINDOW_SQL),
    (inventory.brand_options, catalog.BRAND_OPTIONS_SQL),
    (inventory.model_options, catalog.MODEL_OPTIONS_SQL),
    (inventory.top_brands, catalog.TOP_BRANDS_SQL),
    (inventory.top_models, catalog.TOP_MODELS_SQL),
    (inventory.available_listings, catalog.AVAILABLE_LISTINGS_SQL),
    (inventory.brand_summary, catalog.BRAND_SUMMARY_SQL),
    (inventory.model_summary, catalog.MODEL_SUMMARY_SQL),
    (inventory.price_mileage_points, catalog.PRICE_MILEAGE_POINTS_SQL),
    (inventory.available_count, kpi.AVAILABLE_COUNT_SQL),
    (inventory.new_today_count, kpi.NEW_TODAY_COUNT_SQL),
    (inventory.sold_count, kpi.SOLD_COUNT_SQL),
    (inventory.daily_sales, kpi.DAILY_SALES_SQL),
    (inventory.this_week_sales, kpi.THIS_WEEK_SALES_SQL),
    (inventory.last_week_sales, kpi.LAST_WEEK_SALES_SQL),
    (inventory.kpi_shares, kpi.KPI_SHARES_SQL),
    (inventory.sales_growth, kpi.SALES_GROWTH_SQL),
    (inventory.kpi_overview, kpi.KPI_OVERVIEW_SQL),
    (inventory.stock_by_branch, regions.STOCK_BY_BRANCH_SQL),
    (inventory.stock_by_region, regions.STOCK_BY_REGION_SQL),
    (inventory.region_map_points, regions.REGION_MAP_POINTS_SQL),
    (inventory.map_center, regions.MAP_CENTER_SQL),
    (inventory.stock_rollup, regions.STOCK_ROLLUP_SQL),
    (inventory.state_invariants, invariants.STATE_INVARIANTS_SQL),
    (snapshots.duplicate_count, clean.DUPLICATE_COUNT_SQL),
    (snapshots.drop_duplicate_rows, clean.DROP_DUPLICATE_ROWS_SQL),
    (snapshots.null_profile, clean.NULL_PROFILE_SQL),
    (snapshots.drop_null_rows, clean.DROP_NULL_ROWS_SQL),
    (snapshots.explode_payment_plans, clean.EXPLODE_PAYMENT_PLANS_SQL),
    (snapshots.parse_payment_plans, clean.PARSE_PAYMENT_PLANS_SQL),
    (snapshots.key_conflicts, stage.KEY_CONFLICTS_SQL),
    (snapshots.snapshot_rejects, stage.SNAPSHOT_REJECTS_SQL),
    (snapshots.stage_snapshot, stage.STAGE_SNAPSHOT_SQL),
    (snapshots.load_crawled_snapshots, stage.LOAD_CRAWLED_SNAPSHOTS_SQL),
    (snapshots.staging_bulk_load, stage.STAGING_BULK_LOAD_SQL),
    (snapshots.snapshot_scan, crawl_files.SNAPSHOT_SCAN_SQL),
    (snapshots.snapshot_archive_csv, clean.SNAPSHOT_ARCHIVE_CSV_SQL),
    (snapshots.upsert_listings, MERGE_SQL["upsert_listings"]),
    (snapshots.prune_stale_plans, MERGE_SQL["prune_stale_plans"]),
    (snapshots.upsert_plans, MERGE_SQL["upsert_plans"]),
    (snapshots.replace_snapshot_plans, MERGE_SQL["replace_snapshot_plans"]),
    (snapshots.register_new_listings, MERGE_SQL["register_new_listings"]),
    (snapshots.mark_sold, MERGE_SQL["mark_sold"]),
    (snapshots.restore_relisted, MERGE_SQL["restore_relisted"]),
    (snapshots.merge_status, MERGE_SQL["merge_status"]),
    (snapshots.apply_snapshot, MERGE_SQL["apply_snapshot"]),
    (inventory.days_on_market, market.DAYS_ON_MARKET_SQL),
    (inventory.unsold_curve, market.UNSOLD_CURVE_SQL),
    (history.sales_ledger, replay.sales_ledger_sql(stage.STAGE_SQL_PREFIX)),
    (history.price_changes, market.price_changes_sql(stage.STAGE_SQL_PREFIX)),
    (history.replay_snapshot_history, replay.replay_status_sql(stage.STAGE_SQL_PREFIX)),
    (history.relist_events, replay.relist_events_sql(stage.STAGE_SQL_PREFIX)),
    (history.daily_sales_history, replay.daily_history_sql(stage.STAGE_SQL_PREFIX)),
    (history.weekly_sales_history, replay.weekly_history_sql(stage.STAGE_SQL_PREFIX)),
    (history.publish_state_version, replay.version_counts_sql(stage.STAGE_SQL_PREFIX)),
    (live_stock.live_stock_state, sale_states.sale_states_sql(stage.STAGE_SQL_PREFIX)),
    (pages.extract_listing_cards, extract.EXTRACT_LISTING_CARDS_SQL),
    (pages.extract_listing_ids, extract.EXTRACT_LISTING_IDS_SQL),
    (pages.pair_cards_with_ids, extract.PAIR_CARDS_WITH_IDS_SQL),
    (pages.card_id_mismatch, extract.CARD_ID_MISMATCH_SQL),
    (pages.normalize_listings, extract.NORMALIZE_LISTINGS_SQL),
    (pages.reject_malformed_cards, extract.REJECT_MALFORMED_CARDS_SQL),
    (pages.snapshot_completeness, extract.SNAPSHOT_COMPLETENESS_SQL),
    (pages.select_crawl_attempt, extract.SELECT_CRAWL_ATTEMPT_SQL),
    (pages.ingest_result_pages, extract.INGEST_RESULT_PAGES_SQL),
    (pages.scheduled_slot_run, pages.scheduled_slot_run_sql()),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    base = data_dir(folder)
    got = rows(job(spark, base))
    want = rows(duck(base).execute(sql).df())
    assert got == want

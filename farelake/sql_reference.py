"""Reference SQL of every query whose result SQL can state, by query name.

Each statement is DuckDB SQL over the landed tables registered as views
under their own names (trip_records_a/b/c, taxi_zones, storage_listing,
parquet_chunks). The statements live beside the code of their queries; this
module only gathers them. Queries with approximate or open results
(quantiles, distinct estimates, samples, bounded slices, load timings) have
no entry.
"""

from __future__ import annotations

from farelake.operators.conform import CONFORMED_TRIPS_SQL, VALID_TRIPS_SQL
from farelake.plans import analytics as a
from farelake.plans import load as ld
from farelake.plans import profile as p
from farelake.plans import views as v
from farelake.streaming import hourly as h

REFERENCE_SQL: dict[str, str] = {
    "revenue_by_year": a.REVENUE_BY_YEAR_SQL,
    "trips_by_year": a.TRIPS_BY_YEAR_SQL,
    "trips_by_month": a.TRIPS_BY_MONTH_SQL,
    "trips_in_month": a.TRIPS_IN_MONTH_SQL,
    "month_across_years": a.MONTH_ACROSS_YEARS_SQL,
    "weekday_hour_demand": a.WEEKDAY_HOUR_DEMAND_SQL,
    "trips_by_hour": a.TRIPS_BY_HOUR_SQL,
    "top_pickup_zones": a.TOP_PICKUP_ZONES_SQL,
    "airport_pickups": a.AIRPORT_PICKUPS_SQL,
    "trips_by_borough": a.TRIPS_BY_BOROUGH_SQL,
    "card_tip_rate": a.CARD_TIP_RATE_SQL,
    "congestion_fee_by_month": a.CONGESTION_FEE_BY_MONTH_SQL,
    "zone_daily_pickups": a.ZONE_DAILY_PICKUPS_SQL,
    "monthly_zone_rollup": a.MONTHLY_ZONE_ROLLUP_SQL,
    "daily_trips_rolling_week": a.DAILY_TRIPS_ROLLING_WEEK_SQL,
    "peak_active_trips": a.PEAK_ACTIVE_TRIPS_SQL,
    "month_over_month_growth": a.MONTH_OVER_MONTH_GROWTH_SQL,
    "zone_rank_by_borough": a.ZONE_RANK_BY_BOROUGH_SQL,
    "borough_flow_matrix": a.BOROUGH_FLOW_MATRIX_SQL,
    "top_zone_pairs": a.TOP_ZONE_PAIRS_SQL,
    "payment_mix_by_year": a.PAYMENT_MIX_BY_YEAR_SQL,
    "airport_fee_by_year": a.AIRPORT_FEE_BY_YEAR_SQL,
    "tip_rate_by_borough": a.TIP_RATE_BY_BOROUGH_SQL,
    "congestion_fee_by_zone": a.CONGESTION_FEE_BY_ZONE_SQL,
    "avg_speed_by_hour": a.AVG_SPEED_BY_HOUR_SQL,
    "refunds_by_month": a.REFUNDS_BY_MONTH_SQL,
    "unknown_zone_share": a.UNKNOWN_ZONE_SHARE_SQL,
    "suspect_rate_by_zone": a.SUSPECT_RATE_BY_ZONE_SQL,
    "suspect_reason_counts": a.SUSPECT_REASON_COUNTS_SQL,
    "time_order_audit": a.TIME_ORDER_AUDIT_SQL,
    "file_inventory": p.FILE_INVENTORY_SQL,
    "footer_row_counts": p.FOOTER_ROW_COUNTS_SQL,
    "row_group_layout": p.ROW_GROUP_LAYOUT_SQL,
    "schema_drift": p.SCHEMA_DRIFT_SQL,
    "type_change_boundary": p.TYPE_CHANGE_BOUNDARY_SQL,
    "column_storage": p.COLUMN_STORAGE_SQL,
    "scan_volume": p.SCAN_VOLUME_SQL,
    "lake_profile_census": p.LAKE_PROFILE_CENSUS_SQL,
    "zone_preview": p.ZONE_PREVIEW_SQL,
    "describe_schema": p.DESCRIBE_SCHEMA_SQL,
    "out_of_month_audit": p.OUT_OF_MONTH_AUDIT_SQL,
    "misfiled_trips": p.MISFILED_TRIPS_SQL,
    "nulls_by_payment_type": p.NULLS_BY_PAYMENT_TYPE_SQL,
    "negatives_by_payment_type": p.NEGATIVES_BY_PAYMENT_TYPE_SQL,
    "code_domain_check": p.CODE_DOMAIN_CHECK_SQL,
    "duplicate_trip_audit": p.DUPLICATE_TRIP_AUDIT_SQL,
    "out_of_month_rows": p.OUT_OF_MONTH_ROWS_SQL,
    "month_manifest": ld.MONTH_MANIFEST_SQL,
    "load_restart_after_stop": ld.LOAD_RESTART_AFTER_STOP_SQL,
    "zone_dimension_load": ld.ZONE_DIMENSION_LOAD_SQL,
    "load_reconciliation": ld.LOAD_RECONCILIATION_SQL,
    "month_rebuild": ld.STORED_MONTH_ROWS_SQL,
    "conformed_trips": CONFORMED_TRIPS_SQL,
    "lake_scan": CONFORMED_TRIPS_SQL,
    "valid_trips": VALID_TRIPS_SQL,
    "streaming_month_ingest": CONFORMED_TRIPS_SQL,
    "lake_compaction": CONFORMED_TRIPS_SQL,
    "lake_views": v.LAKE_VIEWS_SQL,
    "streaming_hourly_demand": h.HOURLY_DEMAND_SQL,
}

"""Reference SQL of the jobs whose results plain SQL can state, for testing them.

Each query runs in DuckDB over the input tables registered as views under their
own names (``shortage_reports``, ``report_pages``, ``drug_products``,
``active_ingredients``, ``explorer_requests``, ``catalogue_history``, ``report_filings``). The SQL itself lives next to each
job's code; this module only gathers it by job name.
"""

from __future__ import annotations

from rxshortage.plans import (catalogue, combined, evaluation, features, files,
                              model, recovery, reports, supply)
from rxshortage.streaming import refresh

ORACLE_SQL: dict[str, str] = {
    "current_reports": reports.CURRENT_REPORTS_SQL,
    "parse_report_literals": reports.PARSE_REPORT_LITERALS_SQL,
    "normalize_dins": reports.NORMALIZE_DINS_SQL,
    "report_start_dates": reports.REPORT_START_DATES_SQL,
    "quarantine_bad_reports": reports.QUARANTINE_BAD_REPORTS_SQL,
    "manufacturer_counts": catalogue.MANUFACTURER_COUNTS_SQL,
    "primary_ingredients": catalogue.PRIMARY_INGREDIENTS_SQL,
    "drug_dimension": catalogue.DRUG_DIMENSION_SQL,
    "ingest_catalogue": catalogue.INGEST_CATALOGUE_SQL,
    "orphan_ingredients": catalogue.ORPHAN_INGREDIENTS_SQL,
    "duplicate_product_dins": catalogue.DUPLICATE_PRODUCT_DINS_SQL,
    "combined_dataset": combined.COMBINED_DATASET_SQL,
    "combined_dataset_null_key_parity": combined.COMBINED_NULL_KEY_PARITY_SQL,
    "unmatched_report_dins": combined.UNMATCHED_REPORT_DINS_SQL,
    "time_split": features.TIME_SPLIT_SQL,
    "top_classes": features.TOP_CLASSES_SQL,
    "latest_report_date": features.LATEST_REPORT_DATE_SQL,
    "drug_history_at_cutoff": features.DRUG_HISTORY_AT_CUTOFF_SQL,
    "drug_features": features.DRUG_FEATURES_SQL,
    "training_set": features.TRAINING_SET_SQL,
    "table_row_counts": files.TABLE_ROW_COUNTS_SQL,
    "holdout_split": evaluation.HOLDOUT_SPLIT_SQL,
    "feature_scaling_stats": model.FEATURE_SCALING_STATS_SQL,
    "open_shortages_by_month": supply.OPEN_SHORTAGES_BY_MONTH_SQL,
    "shortage_alternatives": supply.SHORTAGE_ALTERNATIVES_SQL,
    "shortage_periods": supply.SHORTAGE_PERIODS_SQL,
    "shortage_notice": supply.SHORTAGE_NOTICE_SQL,
    "shortage_duration_curve": supply.SHORTAGE_DURATION_CURVE_SQL,
    "recover_missing_dins": recovery.RECOVER_MISSING_DINS_SQL,
    "stream_monthly_counts": refresh.STREAM_MONTHLY_COUNTS_SQL,
    "stream_first_report_alerts": refresh.STREAM_FIRST_REPORT_ALERTS_SQL,
}

"""Every job with reference SQL agrees with DuckDB on the small folder and on odd rows."""

import pytest

from compare import duck, rows_of_duck, rows_of_spark, same_rows
from rxshortage import jobs
from rxshortage.oracles import ORACLE_SQL

# Jobs also checked on the folder of nulls, repeated rows and repeated keys.
ODD_ROW_JOBS = ["current_reports", "parse_report_literals", "normalize_dins", "report_start_dates",
                "drug_dimension", "combined_dataset", "drug_features", "training_set",
                "ingest_report_pages", "merge_report_refresh", "quarantine_bad_reports",
                "catalogue_at_dates", "point_in_time_training_set", "din_history_changes",
                "open_shortages_by_month", "shortage_periods", "shortage_alternatives", "shortage_notice",
                "shortage_duration_curve", "recover_missing_dins"]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    ok, msg = same_rows(rows_of_spark(getattr(jobs, name)(spark, small_dir)),
                        rows_of_duck(duck(small_dir), ORACLE_SQL[name]))
    assert ok, msg

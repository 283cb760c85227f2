"""Queries whose result plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from livegate.plans import config_jobs as CJ
from livegate.plans import topic_jobs as TJ
from tests.oracle import assert_same

CASES = [
    (CJ.config_table_scan, CJ.CONFIG_TABLE_SCAN_SQL),
    (CJ.latest_config_per_customer, CJ.LATEST_CONFIG_PER_CUSTOMER_SQL),
    (CJ.shared_customer_rows, CJ.SHARED_CUSTOMER_ROWS_SQL),
    (CJ.config_snapshot_diff, CJ.CONFIG_SNAPSHOT_DIFF_SQL),
    (TJ.redelivered_records, TJ.REDELIVERED_RECORDS_SQL),
    (TJ.offset_gap_report, TJ.OFFSET_GAP_REPORT_SQL),
    (TJ.batch_record_count, TJ.BATCH_RECORD_COUNT_SQL),
    (TJ.user_activity_batch_counts, TJ.USER_ACTIVITY_BATCH_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(query(spark, data_dir), data_dir, sql)

SELECT unnest([TIMESTAMP '2025-06-05', TIMESTAMP '2025-06-06']) AS snapshot_at, * FROM ${monthly_revenue_report}

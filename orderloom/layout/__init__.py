"""Physical table layout: monthly partitioning, clustering and bucketing in place of indexes, compaction and CSV."""

from orderloom.layout.bucketing import bucket_facts_by_order
from orderloom.layout.clustering import cluster_tables_for_lookup
from orderloom.layout.compaction import compact_order_partitions, superseded_folders
from orderloom.layout.csv_transfer import export_and_import_csv
from orderloom.layout.monthly import (
    migrate_to_monthly_partitions,
    partition_row_counts,
    split_default_partition,
)
from orderloom.layout.tuning import tune_partitioned_warehouse

__all__ = [
    "bucket_facts_by_order",
    "cluster_tables_for_lookup",
    "compact_order_partitions",
    "export_and_import_csv",
    "migrate_to_monthly_partitions",
    "partition_row_counts",
    "split_default_partition",
    "superseded_folders",
    "tune_partitioned_warehouse",
]

SELECT partition_name, row_count FROM ${migrate_to_monthly_partitions}

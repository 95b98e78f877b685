SELECT table_name || '_' || if(month BETWEEN '2025_01' AND '2025_05', month, 'default') AS partition_name,
       count(*) AS row_count, sum(amount)::DECIMAL(18, 2) AS amount, next_id
FROM (SELECT *, max(id) OVER (PARTITION BY table_name) + 1 AS next_id FROM ${fact_rows})
GROUP BY ALL

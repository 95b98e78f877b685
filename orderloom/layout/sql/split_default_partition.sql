SELECT table_name || '_' || if(month BETWEEN '2025_01' AND '2025_06', month, 'default') AS partition_name,
       count(*) AS row_count, sum(amount)::DECIMAL(18, 2) AS amount
FROM ${fact_rows}
GROUP BY ALL

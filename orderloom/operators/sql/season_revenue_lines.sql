SELECT * FROM ${revenue_lines} WHERE order_day BETWEEN DATE '2025-01-01' AND DATE '2025-05-31'

SELECT * FROM ${daily_revenue} WHERE report_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'

SELECT * FROM ${sales_lines} WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED')

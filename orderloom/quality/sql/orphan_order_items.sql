SELECT order_item_id, order_id, stray.order_date AS line_order_date, header.order_date AS header_order_date,
       subtotal, if(header.order_date IS NULL, 'missing_order', 'date_drift') AS reason
FROM (SELECT * FROM order_item ANTI JOIN shop_order USING (order_id, order_date)) AS stray
LEFT JOIN shop_order AS header USING (order_id)

SELECT
    order_id, customer_id, order_date, order_status,
    (SELECT count(*) FROM shop_order_items i WHERE i.order_id = o.order_id) AS item_rows
FROM shop_orders o ANTI JOIN complete_items USING (order_id)

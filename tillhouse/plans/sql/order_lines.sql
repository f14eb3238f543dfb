SELECT * FROM shop_orders JOIN shop_order_items USING (order_id)

SELECT
    order_id,
    replace(shipping_address, chr(10), ', ') AS shipping_address,
    replace(billing_address, chr(10), ', ') AS billing_address
FROM shop_orders

SELECT * FROM (VALUES
    ('products.csv', 'product', ['product_id', 'product_name', 'product_description',
        'product_category', 'product_brand', 'product_price', 'product_quantity']),
    ('customers.csv', 'customer', ['customer_id', 'first_name', 'last_name', 'email',
        'phone_number', 'address', 'city', 'state', 'zip_code']),
    ('orders.csv', 'order', ['order_id', 'customer_id', 'order_date', 'order_status',
        'shipping_address', 'billing_address']),
    ('order-items.csv', 'order-item', ['order_item_id', 'order_id', 'product_id', 'product_name',
        'product_price', 'quantity'])
) AS layouts (file_name, table_name, known_columns)

SELECT
    record['customer_id']::BIGINT AS customer_id,
    record['first_name'] AS first_name,
    record['last_name'] AS last_name,
    record['email'] AS email,
    record['phone_number'] AS phone_number,
    record['address'] AS address,
    record['city'] AS city,
    record['state'] AS state,
    record['zip_code'] AS zip_code
FROM loaded_csv_records
WHERE table_name = 'customer'

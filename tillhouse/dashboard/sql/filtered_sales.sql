SELECT * FROM sales_star
WHERE product_name = 'Tessvar Speaker 5' AND product_brand = 'Quorvane'
    AND date BETWEEN DATE '2020-11-15' AND DATE '2023-02-14'

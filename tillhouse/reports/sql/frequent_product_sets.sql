WITH needed AS (
    SELECT greatest(5, count(DISTINCT order_id) / 10000) FROM basket_members
), pairs AS (
    SELECT order_id, s.product_id AS a, m.product_id AS b
    FROM basket_members s JOIN basket_members m USING (order_id) WHERE b > a
    QUALIFY count(*) OVER (PARTITION BY a, b) >= (FROM needed)
), triples AS (
    SELECT order_id, a, s.b, t.b AS c FROM pairs s JOIN pairs t USING (order_id, a) WHERE c > s.b
    QUALIFY count(*) OVER (PARTITION BY a, s.b, c) >= (FROM needed)
), quadruples AS (
    SELECT a, b, s.c, t.c AS d FROM triples s JOIN triples t USING (order_id, a, b) WHERE d > s.c
    QUALIFY count(*) OVER (PARTITION BY a, b, s.c, d) >= (FROM needed)
)
SELECT a AS product_1, b AS product_2, c AS product_3, d AS product_4, count(*) AS order_count
FROM (FROM pairs UNION ALL BY NAME FROM triples UNION ALL BY NAME FROM quadruples)
GROUP BY ALL

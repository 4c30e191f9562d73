SELECT 'customers' AS table_name, customer_id::BIGINT AS key_value, sum(copies)::BIGINT AS row_count,
       count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM customers GROUP BY ALL)
GROUP BY customer_id
HAVING customer_id IS NULL OR sum(copies) > 1
UNION ALL
SELECT 'category_codes', category_code::BIGINT, sum(copies)::BIGINT, count(*)::BIGINT
FROM (SELECT *, count(*) AS copies FROM category_codes GROUP BY ALL)
GROUP BY category_code
HAVING category_code IS NULL OR sum(copies) > 1
UNION ALL
SELECT 'payment_codes', payment_code::BIGINT, sum(copies)::BIGINT, count(*)::BIGINT
FROM (SELECT *, count(*) AS copies FROM payment_codes GROUP BY ALL)
GROUP BY payment_code
HAVING payment_code IS NULL OR sum(copies) > 1

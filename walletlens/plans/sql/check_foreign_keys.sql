SELECT 'category_code' AS column_name, category_code AS code, count(*)::BIGINT AS row_count
FROM transactions
WHERE category_code IS NULL
   OR category_code NOT IN (SELECT category_code FROM category_codes WHERE category_code IS NOT NULL)
GROUP BY category_code
UNION ALL
SELECT 'payment_code' AS column_name, payment_code AS code, count(*)::BIGINT AS row_count
FROM transactions
WHERE payment_code IS NULL
   OR payment_code NOT IN (SELECT payment_code FROM payment_codes WHERE payment_code IS NOT NULL)
GROUP BY payment_code

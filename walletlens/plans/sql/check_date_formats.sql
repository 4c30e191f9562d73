SELECT 'transactions' AS table_name, 'transaction_date' AS column_name, transaction_date AS value,
       count(*)::BIGINT AS row_count
FROM tx_checked WHERE parsed_date IS NULL GROUP BY transaction_date
UNION ALL
SELECT 'customers', 'credit_card_open_date', credit_card_open_date, count(*)::BIGINT
FROM customers
WHERE NOT (credit_card_open_date IS NULL OR trim(credit_card_open_date) = '')
  AND (NOT regexp_full_match(credit_card_open_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       OR try_strptime(credit_card_open_date, '%Y-%m-%d') IS NULL)
GROUP BY credit_card_open_date
UNION ALL
SELECT 'customers', 'credit_card_closed_date', credit_card_closed_date, count(*)::BIGINT
FROM customers
WHERE NOT (credit_card_closed_date IS NULL OR trim(credit_card_closed_date) = '')
  AND (NOT regexp_full_match(credit_card_closed_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       OR try_strptime(credit_card_closed_date, '%Y-%m-%d') IS NULL)
GROUP BY credit_card_closed_date

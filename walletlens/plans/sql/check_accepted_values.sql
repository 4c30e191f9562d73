SELECT transaction_type, count(*)::BIGINT AS row_count FROM transactions
WHERE transaction_type IS NOT NULL AND transaction_type NOT IN ('Sale', 'Return')
GROUP BY transaction_type

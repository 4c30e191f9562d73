SELECT transaction_id, transaction_amount FROM transactions
WHERE transaction_amount IS NULL OR transaction_amount <= 0

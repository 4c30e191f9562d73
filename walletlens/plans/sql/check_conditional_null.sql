SELECT transaction_id, transaction_type FROM transactions
WHERE number_of_transactions IS NULL AND coalesce(transaction_type <> 'Return', true)

SELECT transaction_id, customer_id, transaction_date, transaction_type, net_amount, txn_count, category,
       payment_method, is_focal, fiscal_year, fiscal_month, fiscal_quarter, credit_card_open_date,
       credit_card_closed_date
FROM enriched

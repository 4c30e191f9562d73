SELECT customer_id, is_churned, active_card_end_date, tenure_days, last_transaction_date, recency_days
FROM customer_features

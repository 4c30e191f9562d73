SELECT customer_id, frequency, monetary, avg_ticket, n_active_rows FROM customer_features

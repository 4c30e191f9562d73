SELECT customer_id, sow_h2_minus_h1, trend_status FROM customer_features

SELECT customer_id, grocery_pct, electronics_pct, other_pct FROM customer_features

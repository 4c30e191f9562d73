SELECT f.customer_id, f.monetary, l.lifetime_total_spend
FROM customer_features f JOIN sow_lifetime_full l USING (customer_id)
WHERE f.monetary IS DISTINCT FROM l.lifetime_total_spend

SELECT f.trend_status, e.category_code, c.category,
       count(DISTINCT e.customer_id)::BIGINT AS customers,
       sum(e.net_amount)::DECIMAL(28,2) AS total_spend,
       sum(CASE WHEN e.is_focal THEN e.net_amount ELSE 0 END)::DECIMAL(28,2) AS abc_spend,
       CASE WHEN sum(e.net_amount) > 0
            THEN sum(CASE WHEN e.is_focal THEN e.net_amount ELSE 0 END)::DOUBLE / sum(e.net_amount)::DOUBLE END AS sow
FROM eligible e
JOIN customer_features f USING (customer_id)
LEFT JOIN category_codes c ON c.category_code = e.category_code
GROUP BY f.trend_status, e.category_code, c.category

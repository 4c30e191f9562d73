SELECT c.category_code, c.category,
       coalesce(s.active_customers, 0)::BIGINT AS active_customers,
       coalesce(s.total_spend, 0)::DECIMAL(28,2) AS total_spend,
       coalesce(s.abc_spend, 0)::DECIMAL(28,2) AS abc_spend,
       CASE WHEN s.total_spend > 0 THEN s.abc_spend::DOUBLE / s.total_spend::DOUBLE END AS sow
FROM category_codes c
LEFT JOIN (
    SELECT category_code, count(DISTINCT customer_id) AS active_customers, sum(net_amount) AS total_spend,
           sum(CASE WHEN is_focal THEN net_amount ELSE 0 END) AS abc_spend
    FROM eligible GROUP BY category_code
) s USING (category_code)

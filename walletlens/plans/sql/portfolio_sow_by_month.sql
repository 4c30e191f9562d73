SELECT date_trunc('month', transaction_date)::DATE AS month_start,
       count(DISTINCT customer_id)::BIGINT AS active_customers,
       sum(net_amount)::DECIMAL(28,2) AS total_spend,
       sum(CASE WHEN is_focal THEN net_amount ELSE 0 END)::DECIMAL(28,2) AS abc_spend,
       CASE WHEN sum(net_amount) > 0
            THEN sum(CASE WHEN is_focal THEN net_amount ELSE 0 END)::DOUBLE / sum(net_amount)::DOUBLE END AS sow
FROM eligible
GROUP BY 1

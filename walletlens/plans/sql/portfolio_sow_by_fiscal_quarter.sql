SELECT fiscal_year, fiscal_quarter,
       count(*)::BIGINT AS customer_quarters,
       count(sow_quarter)::BIGINT AS defined_shares,
       count(*) FILTER (WHERE sow_quarter < 0 OR sow_quarter > 1)::BIGINT AS out_of_bounds,
       sum(quarterly_total_spend)::DECIMAL(28,2) AS total_spend,
       sum(quarterly_abc_spend)::DECIMAL(28,2) AS abc_spend,
       CASE WHEN sum(quarterly_total_spend) > 0
            THEN sum(quarterly_abc_spend)::DOUBLE / sum(quarterly_total_spend)::DOUBLE END AS sow,
       CASE WHEN count(sow_quarter) > 0
            THEN (count(*) FILTER (WHERE sow_quarter < 0 OR sow_quarter > 1))::DOUBLE / count(sow_quarter)
            ELSE 0.0 END AS out_of_bounds_rate
FROM sow_quarterly
GROUP BY fiscal_year, fiscal_quarter

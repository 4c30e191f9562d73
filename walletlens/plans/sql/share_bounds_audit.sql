WITH shares AS (
    SELECT 'lifetime' AS grain, sow_lifetime AS share FROM sow_lifetime_full
    UNION ALL SELECT 'h1', sow_h1 FROM sow_half_full
    UNION ALL SELECT 'h2', sow_h2 FROM sow_half_full
    UNION ALL SELECT 'month', sow_month FROM sow_monthly
    UNION ALL SELECT 'quarter', sow_quarter FROM sow_quarterly
)
SELECT grain, count(*)::BIGINT AS rows, count(share)::BIGINT AS defined_shares,
       count(*) FILTER (WHERE share < 0 OR share > 1)::BIGINT AS out_of_bounds,
       CASE WHEN count(share) > 0
            THEN (count(*) FILTER (WHERE share < 0 OR share > 1))::DOUBLE / count(share) ELSE 0.0 END
         AS out_of_bounds_rate
FROM shares
GROUP BY grain

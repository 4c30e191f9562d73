-- Shared definitions of the wallet-share reference SQL (DuckDB dialect).
-- The raw tables are views named transactions, customers, category_codes,
-- payment_codes and segment_playbook. Every reference query is
-- "WITH <this prelude> <its final SELECT>".
raw_distinct AS (
    SELECT transaction_id, customer_id, transaction_date, transaction_type, transaction_amount,
           number_of_transactions, category_code, payment_code, loaded_at, count(*) AS copies
    FROM transactions
    GROUP BY ALL
),
id_versions AS (
    SELECT transaction_id, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
    FROM raw_distinct
    GROUP BY transaction_id
),
tx_checked AS (
    SELECT t.*,
           coalesce(v.distinct_rows, 1) > 1 AS duplicate_id,
           CASE WHEN regexp_full_match(t.transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                THEN try_strptime(t.transaction_date, '%d-%m-%Y')::DATE END AS parsed_date,
           t.transaction_type IS NOT NULL AND t.transaction_type NOT IN ('Sale', 'Return') AS bad_type,
           coalesce(t.transaction_amount <= 0, true) AS bad_amount,
           t.number_of_transactions IS NULL AND coalesce(t.transaction_type <> 'Return', true) AS missing_count,
           t.category_code IS NULL
             OR t.category_code NOT IN (SELECT category_code FROM category_codes WHERE category_code IS NOT NULL)
             AS unknown_category,
           t.payment_code IS NULL
             OR t.payment_code NOT IN (SELECT payment_code FROM payment_codes WHERE payment_code IS NOT NULL)
             AS unknown_payment
    FROM transactions t
    LEFT JOIN id_versions v USING (transaction_id)
),
tx_reasons AS (
    SELECT *,
           list_sort(list_filter([
               CASE WHEN bad_amount THEN 'bad_amount' END,
               CASE WHEN parsed_date IS NULL THEN 'bad_date' END,
               CASE WHEN bad_type THEN 'bad_type' END,
               CASE WHEN duplicate_id THEN 'duplicate_id' END,
               CASE WHEN missing_count THEN 'missing_count' END,
               CASE WHEN unknown_category THEN 'unknown_category' END,
               CASE WHEN unknown_payment THEN 'unknown_payment' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM tx_checked
),
valid AS (
    SELECT DISTINCT
           transaction_id, customer_id, parsed_date AS transaction_date, transaction_type, transaction_amount,
           CASE WHEN transaction_type = 'Sale' THEN transaction_amount ELSE -transaction_amount END AS net_amount,
           CASE WHEN transaction_type = 'Return' THEN 0 ELSE number_of_transactions END::BIGINT AS txn_count,
           category_code, payment_code, loaded_at,
           (year(parsed_date) + CASE WHEN month(parsed_date) >= 8 THEN 1 ELSE 0 END)::INTEGER AS fiscal_year,
           (((month(parsed_date) - 8 + 12) % 12) + 1)::INTEGER AS fiscal_month,
           ((((month(parsed_date) - 8 + 12) % 12) + 1 + 2) // 3)::INTEGER AS fiscal_quarter
    FROM tx_reasons
    WHERE len(reasons) = 0
),
cust_distinct AS (
    SELECT DISTINCT * FROM customers
),
cust_versions AS (
    SELECT customer_id, count(*) AS versions FROM cust_distinct GROUP BY customer_id
),
cust_parsed AS (
    SELECT c.*, v.versions,
           (c.credit_card_open_date IS NULL OR trim(c.credit_card_open_date) = '') AS open_blank,
           (c.credit_card_closed_date IS NULL OR trim(c.credit_card_closed_date) = '') AS close_blank,
           CASE WHEN regexp_full_match(c.credit_card_open_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(c.credit_card_open_date, '%Y-%m-%d')::DATE END AS open_d,
           CASE WHEN regexp_full_match(c.credit_card_closed_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(c.credit_card_closed_date, '%Y-%m-%d')::DATE END AS close_d
    FROM cust_distinct c
    JOIN cust_versions v ON c.customer_id IS NOT DISTINCT FROM v.customer_id
),
cust_status AS (
    SELECT *,
           CASE WHEN versions > 1
                  OR (NOT open_blank AND open_d IS NULL)
                  OR (NOT close_blank AND close_d IS NULL) THEN 'quarantined'
                WHEN open_blank THEN 'dropped'
                ELSE 'clean' END AS status
    FROM cust_parsed
),
cardholders AS (
    SELECT customer_id, age, gender, membership_type,
           open_d AS credit_card_open_date, close_d AS credit_card_closed_date,
           credit_card_limit, credit_card_apr
    FROM cust_status
    WHERE status = 'clean'
),
enriched AS (
    SELECT v.*, c.credit_card_open_date, c.credit_card_closed_date, cc.category, pc.payment_method,
           coalesce(pc.payment_method = 'ABC Bank Credit Card', false) AS is_focal
    FROM valid v
    JOIN cardholders c USING (customer_id)
    LEFT JOIN category_codes cc USING (category_code)
    LEFT JOIN payment_codes pc USING (payment_code)
),
bounds AS (
    SELECT min(transaction_date) AS study_start_date, max(transaction_date) AS study_end_date FROM enriched
),
eligible AS (
    SELECT e.*,
           CASE WHEN e.credit_card_closed_date IS NULL OR e.credit_card_closed_date > b.study_end_date
                THEN b.study_end_date ELSE e.credit_card_closed_date END AS active_card_end_date
    FROM enriched e, bounds b
    WHERE e.transaction_date >= e.credit_card_open_date
      AND e.transaction_date <= CASE WHEN e.credit_card_closed_date IS NULL
                                       OR e.credit_card_closed_date > b.study_end_date
                                     THEN b.study_end_date ELSE e.credit_card_closed_date END
),
windows_base AS (
    SELECT customer_id,
           any_value(credit_card_open_date) AS credit_card_open_date,
           any_value(credit_card_closed_date) AS credit_card_closed_date
    FROM enriched
    GROUP BY customer_id
),
windows AS (
    SELECT w.customer_id, w.credit_card_open_date, w.credit_card_closed_date,
           CASE WHEN w.credit_card_closed_date IS NULL OR w.credit_card_closed_date > b.study_end_date
                THEN b.study_end_date ELSE w.credit_card_closed_date END AS active_card_end_date,
           greatest(w.credit_card_open_date, b.study_start_date) AS observed_active_start_date,
           CASE WHEN w.credit_card_closed_date IS NULL OR w.credit_card_closed_date > b.study_end_date
                THEN b.study_end_date ELSE w.credit_card_closed_date END AS observed_active_end_date
    FROM windows_base w, bounds b
),
observed_windows AS (
    SELECT *,
           observed_active_start_date <= observed_active_end_date AS has_observed_active_window,
           CASE WHEN observed_active_start_date <= observed_active_end_date
                THEN date_diff('day', observed_active_start_date, observed_active_end_date) + 1
                ELSE 0 END::BIGINT AS observed_active_window_days
    FROM windows
),
spend AS (
    SELECT e.customer_id,
           sum(e.net_amount) AS total,
           sum(CASE WHEN e.is_focal THEN e.net_amount ELSE 0 END) AS abc,
           sum(CASE WHEN h1 THEN e.net_amount ELSE 0 END) AS h1_total,
           sum(CASE WHEN h1 AND e.is_focal THEN e.net_amount ELSE 0 END) AS h1_abc,
           sum(CASE WHEN NOT h1 THEN e.net_amount ELSE 0 END) AS h2_total,
           sum(CASE WHEN NOT h1 AND e.is_focal THEN e.net_amount ELSE 0 END) AS h2_abc,
           sum(e.txn_count) AS frequency,
           count(*) AS n_active_rows,
           max(e.transaction_date) AS last_transaction_date,
           sum(CASE WHEN e.category = 'Grocery' THEN e.net_amount ELSE 0 END) AS grocery_spend,
           sum(CASE WHEN e.category = 'Electronics' THEN e.net_amount ELSE 0 END) AS electronics_spend,
           sum(CASE WHEN e.category IS DISTINCT FROM 'Grocery' AND e.category IS DISTINCT FROM 'Electronics'
                    THEN e.net_amount ELSE 0 END) AS other_spend,
           sum(CASE WHEN e.payment_method = 'Debit Card' THEN e.net_amount ELSE 0 END) AS pay_debit_card,
           sum(CASE WHEN e.payment_method = 'Other Bank Credit Card' THEN e.net_amount ELSE 0 END) AS pay_other_bank_credit_card,
           sum(CASE WHEN e.payment_method = 'ABC Bank Credit Card' THEN e.net_amount ELSE 0 END) AS pay_abc_bank_credit_card,
           sum(CASE WHEN e.payment_method = 'Cash/UPI' THEN e.net_amount ELSE 0 END) AS pay_cash_upi,
           sum(CASE WHEN e.payment_method = 'Metro Wallet' THEN e.net_amount ELSE 0 END) AS pay_metro_wallet,
           sum(CASE WHEN e.payment_method = 'Gift Voucher' THEN e.net_amount ELSE 0 END) AS pay_gift_voucher
    FROM (
        SELECT e.*,
               2 * date_diff('day', w.observed_active_start_date, e.transaction_date)
                 <= date_diff('day', w.observed_active_start_date, w.observed_active_end_date) AS h1
        FROM eligible e JOIN observed_windows w USING (customer_id)
    ) e
    GROUP BY e.customer_id
),
sow_lifetime AS (
    SELECT w.*,
           coalesce(s.total, 0)::DECIMAL(28,2) AS lifetime_total_spend,
           coalesce(s.abc, 0)::DECIMAL(28,2) AS lifetime_abc_spend
    FROM observed_windows w LEFT JOIN spend s USING (customer_id)
),
sow_lifetime_full AS (
    SELECT *,
           CASE WHEN lifetime_total_spend > 0 THEN lifetime_abc_spend::DOUBLE / lifetime_total_spend::DOUBLE END AS sow_lifetime,
           lifetime_abc_spend < 0 AS is_abc_return_dominated,
           lifetime_abc_spend > lifetime_total_spend AND lifetime_total_spend > 0 AS is_cross_channel_return_skewed,
           lifetime_total_spend > 0 AND NOT lifetime_abc_spend < 0
             AND NOT (lifetime_abc_spend > lifetime_total_spend AND lifetime_total_spend > 0) AS use_for_bounded_features
    FROM sow_lifetime
),
sow_half AS (
    SELECT w.customer_id, w.has_observed_active_window, w.observed_active_start_date, w.observed_active_end_date,
           coalesce(s.h1_total, 0)::DECIMAL(28,2) AS h1_total_spend,
           coalesce(s.h1_abc, 0)::DECIMAL(28,2) AS h1_abc_spend,
           coalesce(s.h2_total, 0)::DECIMAL(28,2) AS h2_total_spend,
           coalesce(s.h2_abc, 0)::DECIMAL(28,2) AS h2_abc_spend
    FROM observed_windows w LEFT JOIN spend s USING (customer_id)
),
sow_half_full AS (
    SELECT *,
           CASE WHEN h1_total_spend > 0 THEN h1_abc_spend::DOUBLE / h1_total_spend::DOUBLE END AS sow_h1,
           CASE WHEN h2_total_spend > 0 THEN h2_abc_spend::DOUBLE / h2_total_spend::DOUBLE END AS sow_h2,
           h1_total_spend > 0 AND h1_abc_spend >= 0 AND NOT h1_abc_spend > h1_total_spend AS h1_bounded,
           h2_total_spend > 0 AND h2_abc_spend >= 0 AND NOT h2_abc_spend > h2_total_spend AS h2_bounded
    FROM sow_half
),
panel AS (
    SELECT customer_id, month_start::DATE AS month_start
    FROM (
        SELECT customer_id,
               unnest(generate_series(date_trunc('month', observed_active_start_date)::TIMESTAMP,
                                      date_trunc('month', observed_active_end_date)::TIMESTAMP,
                                      INTERVAL 1 MONTH)) AS month_start
        FROM observed_windows
        WHERE has_observed_active_window
    )
),
month_panel AS (
    SELECT customer_id, month_start, last_day(month_start) AS month_end,
           (year(month_start) + CASE WHEN month(month_start) >= 8 THEN 1 ELSE 0 END)::INTEGER AS fiscal_year,
           (((month(month_start) - 8 + 12) % 12) + 1)::INTEGER AS fiscal_month,
           ((((month(month_start) - 8 + 12) % 12) + 1 + 2) // 3)::INTEGER AS fiscal_quarter
    FROM panel
),
monthly_spend AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month_start,
           sum(net_amount) AS total, sum(CASE WHEN is_focal THEN net_amount ELSE 0 END) AS abc
    FROM eligible
    GROUP BY ALL
),
sow_monthly AS (
    SELECT p.*,
           coalesce(s.total, 0)::DECIMAL(28,2) AS monthly_total_spend,
           coalesce(s.abc, 0)::DECIMAL(28,2) AS monthly_abc_spend,
           CASE WHEN coalesce(s.total, 0) > 0 THEN s.abc::DOUBLE / s.total::DOUBLE END AS sow_month
    FROM month_panel p LEFT JOIN monthly_spend s USING (customer_id, month_start)
),
sow_quarterly AS (
    SELECT customer_id, fiscal_year, fiscal_quarter,
           sum(monthly_total_spend)::DECIMAL(28,2) AS quarterly_total_spend,
           sum(monthly_abc_spend)::DECIMAL(28,2) AS quarterly_abc_spend,
           CASE WHEN sum(monthly_total_spend) > 0
                THEN sum(monthly_abc_spend)::DOUBLE / sum(monthly_total_spend)::DOUBLE END AS sow_quarter
    FROM sow_monthly
    GROUP BY customer_id, fiscal_year, fiscal_quarter
),
features AS (
    SELECT c.customer_id, c.age, c.gender, c.membership_type, c.credit_card_open_date, c.credit_card_closed_date,
           c.credit_card_limit, c.credit_card_apr,
           c.credit_card_closed_date IS NOT NULL AS is_churned,
           CASE WHEN c.credit_card_closed_date IS NULL OR c.credit_card_closed_date > b.study_end_date
                THEN b.study_end_date ELSE c.credit_card_closed_date END AS active_card_end_date,
           date_diff('day', c.credit_card_open_date,
                     CASE WHEN c.credit_card_closed_date IS NULL OR c.credit_card_closed_date > b.study_end_date
                          THEN b.study_end_date ELSE c.credit_card_closed_date END)::BIGINT AS tenure_days,
           s.last_transaction_date,
           coalesce(date_diff('day', s.last_transaction_date, b.study_end_date),
                    date_diff('day', c.credit_card_open_date,
                              CASE WHEN c.credit_card_closed_date IS NULL OR c.credit_card_closed_date > b.study_end_date
                                   THEN b.study_end_date ELSE c.credit_card_closed_date END))::BIGINT AS recency_days,
           coalesce(s.frequency, 0)::BIGINT AS frequency,
           coalesce(s.total, 0)::DECIMAL(28,2) AS monetary,
           CASE WHEN coalesce(s.n_active_rows, 0) > 0 THEN s.total::DOUBLE / s.n_active_rows ELSE 0.0 END AS avg_ticket,
           coalesce(s.n_active_rows, 0)::BIGINT AS n_active_rows,
           CASE WHEN s.total > 0 THEN s.grocery_spend::DOUBLE / s.total::DOUBLE END AS grocery_pct,
           CASE WHEN s.total > 0 THEN s.electronics_spend::DOUBLE / s.total::DOUBLE END AS electronics_pct,
           CASE WHEN s.total > 0 THEN s.other_spend::DOUBLE / s.total::DOUBLE END AS other_pct,
           CASE WHEN s.total > 0 THEN s.pay_debit_card::DOUBLE / s.total::DOUBLE END AS payment_pct_debit_card,
           CASE WHEN s.total > 0 THEN s.pay_other_bank_credit_card::DOUBLE / s.total::DOUBLE END AS payment_pct_other_bank_credit_card,
           CASE WHEN s.total > 0 THEN s.pay_abc_bank_credit_card::DOUBLE / s.total::DOUBLE END AS payment_pct_abc_bank_credit_card,
           CASE WHEN s.total > 0 THEN s.pay_cash_upi::DOUBLE / s.total::DOUBLE END AS payment_pct_cash_upi,
           CASE WHEN s.total > 0 THEN s.pay_metro_wallet::DOUBLE / s.total::DOUBLE END AS payment_pct_metro_wallet,
           CASE WHEN s.total > 0 THEN s.pay_gift_voucher::DOUBLE / s.total::DOUBLE END AS payment_pct_gift_voucher,
           l.sow_lifetime,
           coalesce(l.use_for_bounded_features, false) AS use_for_bounded_features,
           coalesce(l.is_abc_return_dominated, false) AS is_abc_return_dominated,
           coalesce(l.is_cross_channel_return_skewed, false) AS is_cross_channel_return_skewed,
           coalesce(l.sow_lifetime < 0 OR l.sow_lifetime > 1, false) AS lifetime_sow_out_of_bounds,
           CASE WHEN h.sow_h1 IS NOT NULL AND h.sow_h2 IS NOT NULL THEN h.sow_h2 - h.sow_h1 END AS sow_h2_minus_h1,
           coalesce(h.h1_bounded AND h.h2_bounded, false) AS use_half_window_delta_for_bounded_features
    FROM cardholders c
    CROSS JOIN bounds b
    LEFT JOIN spend s USING (customer_id)
    LEFT JOIN sow_lifetime_full l USING (customer_id)
    LEFT JOIN sow_half_full h USING (customer_id)
),
customer_features AS (
    SELECT *,
           CASE WHEN NOT use_half_window_delta_for_bounded_features THEN 'Undetermined'
                WHEN sow_h2_minus_h1 <= -0.05 THEN 'Declining'
                WHEN sow_h2_minus_h1 >= 0.05 THEN 'Improving'
                ELSE 'Stable' END AS trend_status,
           sow_lifetime IS NOT NULL AS has_measurable_sow,
           n_active_rows = 0 AS is_dormant_cardholder
    FROM features
),
route AS (
    SELECT customer_id,
           CASE WHEN is_dormant_cardholder THEN 'Dormant'
                WHEN NOT has_measurable_sow THEN 'Return-Heavy/Anomalous'
                ELSE 'Measurable-SoW' END AS segment_population,
           CASE WHEN is_dormant_cardholder THEN 'Dormant Cardholders'
                WHEN NOT has_measurable_sow THEN 'Return-Heavy/Anomalous' END AS rule_segment
    FROM customer_features
),
decline_labels AS (
    SELECT customer_id, CASE WHEN trend_status = 'Declining' THEN 1 ELSE 0 END::INTEGER AS label
    FROM customer_features
    WHERE trend_status IN ('Declining', 'Stable', 'Improving')
)

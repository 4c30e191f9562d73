WITH measurable AS (
    SELECT f.* FROM customer_features f JOIN route r USING (customer_id)
    WHERE r.segment_population = 'Measurable-SoW'
),
logged AS (
    SELECT customer_id,
           ln(1 + recency_days::DOUBLE) AS recency_days,
           ln(1 + frequency::DOUBLE) AS frequency,
           ln(1 + monetary::DOUBLE) AS monetary,
           ln(1 + avg_ticket::DOUBLE) AS avg_ticket,
           tenure_days::DOUBLE AS tenure_days,
           grocery_pct::DOUBLE AS grocery_pct,
           electronics_pct::DOUBLE AS electronics_pct,
           other_pct::DOUBLE AS other_pct,
           payment_pct_abc_bank_credit_card::DOUBLE AS payment_pct_abc_bank_credit_card,
           payment_pct_cash_upi::DOUBLE AS payment_pct_cash_upi,
           payment_pct_debit_card::DOUBLE AS payment_pct_debit_card,
           payment_pct_other_bank_credit_card::DOUBLE AS payment_pct_other_bank_credit_card,
           sow_lifetime::DOUBLE AS sow_lifetime
    FROM measurable
),
clip AS (
    SELECT quantile_cont(recency_days, [0.005, 0.995]) AS q_recency_days,
           quantile_cont(frequency, [0.005, 0.995]) AS q_frequency,
           quantile_cont(monetary, [0.005, 0.995]) AS q_monetary,
           quantile_cont(avg_ticket, [0.005, 0.995]) AS q_avg_ticket,
           quantile_cont(tenure_days, [0.005, 0.995]) AS q_tenure_days,
           quantile_cont(grocery_pct, [0.005, 0.995]) AS q_grocery_pct,
           quantile_cont(electronics_pct, [0.005, 0.995]) AS q_electronics_pct,
           quantile_cont(other_pct, [0.005, 0.995]) AS q_other_pct,
           quantile_cont(payment_pct_abc_bank_credit_card, [0.005, 0.995]) AS q_payment_pct_abc_bank_credit_card,
           quantile_cont(payment_pct_cash_upi, [0.005, 0.995]) AS q_payment_pct_cash_upi,
           quantile_cont(payment_pct_debit_card, [0.005, 0.995]) AS q_payment_pct_debit_card,
           quantile_cont(payment_pct_other_bank_credit_card, [0.005, 0.995]) AS q_payment_pct_other_bank_credit_card,
           quantile_cont(sow_lifetime, [0.005, 0.995]) AS q_sow_lifetime
    FROM logged
),
clipped AS (
    SELECT l.customer_id,
           least(greatest(l.recency_days, q.q_recency_days[1]), q.q_recency_days[2]) AS recency_days,
           least(greatest(l.frequency, q.q_frequency[1]), q.q_frequency[2]) AS frequency,
           least(greatest(l.monetary, q.q_monetary[1]), q.q_monetary[2]) AS monetary,
           least(greatest(l.avg_ticket, q.q_avg_ticket[1]), q.q_avg_ticket[2]) AS avg_ticket,
           least(greatest(l.tenure_days, q.q_tenure_days[1]), q.q_tenure_days[2]) AS tenure_days,
           least(greatest(l.grocery_pct, q.q_grocery_pct[1]), q.q_grocery_pct[2]) AS grocery_pct,
           least(greatest(l.electronics_pct, q.q_electronics_pct[1]), q.q_electronics_pct[2]) AS electronics_pct,
           least(greatest(l.other_pct, q.q_other_pct[1]), q.q_other_pct[2]) AS other_pct,
           least(greatest(l.payment_pct_abc_bank_credit_card, q.q_payment_pct_abc_bank_credit_card[1]), q.q_payment_pct_abc_bank_credit_card[2]) AS payment_pct_abc_bank_credit_card,
           least(greatest(l.payment_pct_cash_upi, q.q_payment_pct_cash_upi[1]), q.q_payment_pct_cash_upi[2]) AS payment_pct_cash_upi,
           least(greatest(l.payment_pct_debit_card, q.q_payment_pct_debit_card[1]), q.q_payment_pct_debit_card[2]) AS payment_pct_debit_card,
           least(greatest(l.payment_pct_other_bank_credit_card, q.q_payment_pct_other_bank_credit_card[1]), q.q_payment_pct_other_bank_credit_card[2]) AS payment_pct_other_bank_credit_card,
           least(greatest(l.sow_lifetime, q.q_sow_lifetime[1]), q.q_sow_lifetime[2]) AS sow_lifetime
    FROM logged l, clip q
),
stats AS (
    SELECT avg(recency_days) AS m_recency_days, stddev_pop(recency_days) AS s_recency_days,
           avg(frequency) AS m_frequency, stddev_pop(frequency) AS s_frequency,
           avg(monetary) AS m_monetary, stddev_pop(monetary) AS s_monetary,
           avg(avg_ticket) AS m_avg_ticket, stddev_pop(avg_ticket) AS s_avg_ticket,
           avg(tenure_days) AS m_tenure_days, stddev_pop(tenure_days) AS s_tenure_days,
           avg(grocery_pct) AS m_grocery_pct, stddev_pop(grocery_pct) AS s_grocery_pct,
           avg(electronics_pct) AS m_electronics_pct, stddev_pop(electronics_pct) AS s_electronics_pct,
           avg(other_pct) AS m_other_pct, stddev_pop(other_pct) AS s_other_pct,
           avg(payment_pct_abc_bank_credit_card) AS m_payment_pct_abc_bank_credit_card, stddev_pop(payment_pct_abc_bank_credit_card) AS s_payment_pct_abc_bank_credit_card,
           avg(payment_pct_cash_upi) AS m_payment_pct_cash_upi, stddev_pop(payment_pct_cash_upi) AS s_payment_pct_cash_upi,
           avg(payment_pct_debit_card) AS m_payment_pct_debit_card, stddev_pop(payment_pct_debit_card) AS s_payment_pct_debit_card,
           avg(payment_pct_other_bank_credit_card) AS m_payment_pct_other_bank_credit_card, stddev_pop(payment_pct_other_bank_credit_card) AS s_payment_pct_other_bank_credit_card,
           avg(sow_lifetime) AS m_sow_lifetime, stddev_pop(sow_lifetime) AS s_sow_lifetime
    FROM clipped
)
SELECT c.customer_id,
       CASE WHEN s.s_recency_days > 0 THEN (c.recency_days - s.m_recency_days) / s.s_recency_days ELSE 0.0 END AS recency_days,
       CASE WHEN s.s_frequency > 0 THEN (c.frequency - s.m_frequency) / s.s_frequency ELSE 0.0 END AS frequency,
       CASE WHEN s.s_monetary > 0 THEN (c.monetary - s.m_monetary) / s.s_monetary ELSE 0.0 END AS monetary,
       CASE WHEN s.s_avg_ticket > 0 THEN (c.avg_ticket - s.m_avg_ticket) / s.s_avg_ticket ELSE 0.0 END AS avg_ticket,
       CASE WHEN s.s_tenure_days > 0 THEN (c.tenure_days - s.m_tenure_days) / s.s_tenure_days ELSE 0.0 END AS tenure_days,
       CASE WHEN s.s_grocery_pct > 0 THEN (c.grocery_pct - s.m_grocery_pct) / s.s_grocery_pct ELSE 0.0 END AS grocery_pct,
       CASE WHEN s.s_electronics_pct > 0 THEN (c.electronics_pct - s.m_electronics_pct) / s.s_electronics_pct ELSE 0.0 END AS electronics_pct,
       CASE WHEN s.s_other_pct > 0 THEN (c.other_pct - s.m_other_pct) / s.s_other_pct ELSE 0.0 END AS other_pct,
       CASE WHEN s.s_payment_pct_abc_bank_credit_card > 0 THEN (c.payment_pct_abc_bank_credit_card - s.m_payment_pct_abc_bank_credit_card) / s.s_payment_pct_abc_bank_credit_card ELSE 0.0 END AS payment_pct_abc_bank_credit_card,
       CASE WHEN s.s_payment_pct_cash_upi > 0 THEN (c.payment_pct_cash_upi - s.m_payment_pct_cash_upi) / s.s_payment_pct_cash_upi ELSE 0.0 END AS payment_pct_cash_upi,
       CASE WHEN s.s_payment_pct_debit_card > 0 THEN (c.payment_pct_debit_card - s.m_payment_pct_debit_card) / s.s_payment_pct_debit_card ELSE 0.0 END AS payment_pct_debit_card,
       CASE WHEN s.s_payment_pct_other_bank_credit_card > 0 THEN (c.payment_pct_other_bank_credit_card - s.m_payment_pct_other_bank_credit_card) / s.s_payment_pct_other_bank_credit_card ELSE 0.0 END AS payment_pct_other_bank_credit_card,
       CASE WHEN s.s_sow_lifetime > 0 THEN (c.sow_lifetime - s.m_sow_lifetime) / s.s_sow_lifetime ELSE 0.0 END AS sow_lifetime
FROM clipped c, stats s

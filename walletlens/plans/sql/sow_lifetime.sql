SELECT customer_id, credit_card_open_date, credit_card_closed_date, active_card_end_date,
       observed_active_start_date, observed_active_end_date, has_observed_active_window,
       observed_active_window_days, lifetime_total_spend, lifetime_abc_spend, sow_lifetime,
       is_abc_return_dominated, is_cross_channel_return_skewed, use_for_bounded_features,
       coalesce(sow_lifetime < 0 OR sow_lifetime > 1, false) AS sow_out_of_bounds
FROM sow_lifetime_full

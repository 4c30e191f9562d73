SELECT customer_id, credit_card_open_date, credit_card_closed_date, active_card_end_date,
       observed_active_start_date, observed_active_end_date, has_observed_active_window,
       observed_active_window_days
FROM observed_windows

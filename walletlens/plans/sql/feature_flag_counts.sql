SELECT measure, customers FROM (
    SELECT count(*) FILTER (WHERE use_for_bounded_features)::BIGINT AS bounded,
           count(*) FILTER (WHERE is_abc_return_dominated)::BIGINT AS return_dominated,
           count(*) FILTER (WHERE is_cross_channel_return_skewed)::BIGINT AS cross_channel_skewed,
           count(*) FILTER (WHERE lifetime_sow_out_of_bounds)::BIGINT AS lifetime_out_of_bounds,
           count(*) FILTER (WHERE use_half_window_delta_for_bounded_features)::BIGINT AS usable_delta,
           count(*) FILTER (WHERE has_measurable_sow)::BIGINT AS measurable,
           count(*) FILTER (WHERE is_dormant_cardholder)::BIGINT AS dormant,
           count(*) FILTER (WHERE NOT is_dormant_cardholder AND NOT has_measurable_sow)::BIGINT AS return_heavy,
           count(*) FILTER (WHERE is_churned)::BIGINT AS churned,
           count(*) FILTER (WHERE trend_status = 'Declining')::BIGINT AS trend_declining,
           count(*) FILTER (WHERE trend_status = 'Stable')::BIGINT AS trend_stable,
           count(*) FILTER (WHERE trend_status = 'Improving')::BIGINT AS trend_improving,
           count(*) FILTER (WHERE trend_status = 'Undetermined')::BIGINT AS trend_undetermined
    FROM customer_features
) UNPIVOT (customers FOR measure IN (bounded, return_dominated, cross_channel_skewed, lifetime_out_of_bounds,
                                     usable_delta, measurable, dormant, return_heavy, churned, trend_declining,
                                     trend_stable, trend_improving, trend_undetermined))

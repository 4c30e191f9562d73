SELECT customer_id, segment_population, rule_segment FROM route

SELECT transaction_id, row_count, distinct_rows FROM id_versions WHERE row_count > 1

SELECT study_start_date, study_end_date FROM bounds

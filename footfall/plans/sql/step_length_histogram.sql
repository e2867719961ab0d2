SELECT task_id, band, sessions FROM cohort_bands WHERE measure = 'step_length'

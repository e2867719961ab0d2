PIVOT (SELECT task_id, session_count, band, ratio FROM cohort_bands)
ON band IN ('1s_3s', '4s_6s', '7s_9s', '10s_30s', '30s_60s', '1m_3m', '3m_10m', '10m_30m', '30m',
            '1_3', '4_6', '7_9', '10_30', '30_60', '60')
USING first(ratio)

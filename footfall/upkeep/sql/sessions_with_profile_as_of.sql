SELECT session_id, s.user_id, start_time,
       CASE WHEN change_type = 'delete' THEN 'deleted' WHEN change_type IS NOT NULL THEN 'change'
            WHEN u.user_id IS NOT NULL THEN 'snapshot' ELSE 'unknown' END AS profile_source,
       CASE profile_source WHEN 'change' THEN c.age WHEN 'snapshot' THEN u.age END AS age,
       CASE profile_source WHEN 'change' THEN c.professional WHEN 'snapshot' THEN u.professional END AS professional,
       CASE profile_source WHEN 'change' THEN c.city WHEN 'snapshot' THEN u.city END AS city,
       CASE profile_source WHEN 'change' THEN c.sex WHEN 'snapshot' THEN u.sex END AS sex
FROM all_sessions s
LEFT JOIN user_info_change c ON c.user_id = s.user_id AND changed_at <= start_time
LEFT JOIN user_info u ON u.user_id = s.user_id
WHERE s.user_id IS NOT NULL AND start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY changed_at DESC, change_id DESC) = 1

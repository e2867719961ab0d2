SELECT user_id, username, name, age, professional, city, sex, changed_at FROM last_changes WHERE change_type <> 'delete'
UNION ALL
SELECT *, NULL FROM user_info ANTI JOIN user_info_change USING (user_id)

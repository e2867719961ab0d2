SELECT user_id, age, professional, city, sex FROM user_info

SELECT * FROM {{user_profiles}} WHERE user_id IN (SELECT user_id FROM userrole WHERE role_code = 2)

-- Sign-ups with the fault of their form. The email pattern spells out its word boundaries for all scripts.
SELECT request_id, ts, if(route = 'register_customer', 1, 2) AS role_code, texts['forename'] AS forename,
       texts['surname'] AS surname, texts['email'] AS email, strip_accents(lower(texts['email'])) AS email_key, CASE
    WHEN texts['forename'] IS NULL THEN 'Field forename is missing.'
    WHEN texts['surname'] IS NULL THEN 'Field surname is missing.'
    WHEN texts['email'] IS NULL THEN 'Field email is missing.'
    WHEN texts['password'] IS NULL THEN 'Field password is missing.'
    WHEN NOT regexp_matches(texts['email'],
        '^\w[A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Z|a-z]{1,6}([A-Za-z]($|[^\pL\pN_])|\|[\pL\pN_])') THEN 'Invalid email.'
    WHEN length(texts['password']) < 8 THEN 'Invalid password.'
END AS fault
FROM {{_requests}}
WHERE route IN ('register_customer', 'register_courier')

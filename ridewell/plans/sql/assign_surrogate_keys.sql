-- Dense keys after 1000 for distinct rider rows in signup order.
SELECT CAST(1000 + row_number() OVER (ORDER BY created_at NULLS FIRST, cust_id NULLS FIRST, name NULLS FIRST, phone_number NULLS FIRST, email NULLS FIRST) AS BIGINT) AS surrogate_key,
       cust_id, created_at, phone_number
FROM (SELECT DISTINCT * FROM riders)

-- Emails, compared exactly, held by two or more customers.
SELECT email, count(DISTINCT cust_id) AS customers, min(cust_id) AS first_cust_id
FROM riders WHERE email IS NOT NULL GROUP BY email HAVING count(DISTINCT cust_id) >= 2

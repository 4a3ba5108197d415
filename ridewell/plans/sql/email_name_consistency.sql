-- Whether each distinct rider's email local part equals the name as 'first.last', ignoring case.
WITH d AS (SELECT cust_id, name, email FROM (SELECT DISTINCT * FROM riders) WHERE name IS NOT NULL AND email IS NOT NULL),
e AS (SELECT *, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', '.', 'g')) AS expected,
             CASE WHEN position('@' IN email) > 0 THEN lower(email[1:length(email) - position('@' IN reverse(email))]) ELSE lower(email) END AS actual FROM d)
SELECT cust_id, name, email, actual = expected AS matches FROM e

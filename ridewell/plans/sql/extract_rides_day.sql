-- Every rides row created on 2024-04-15, repeats included.
SELECT * FROM rides WHERE created_at >= TIMESTAMP '2024-04-15 00:00:00' AND created_at < TIMESTAMP '2024-04-16 00:00:00'

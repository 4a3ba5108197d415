-- Distinct rides created strictly after 2024-06-01 12:00:00.
SELECT DISTINCT * FROM rides WHERE created_at > TIMESTAMP '2024-06-01 12:00:00'

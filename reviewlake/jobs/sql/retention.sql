SELECT b AS bronze_rows, s AS silver_rows, b - s AS invalid_rows,
       CASE WHEN b > 0 THEN round(s / b, 4) END AS retention_ratio
FROM (SELECT (SELECT CAST(count(*) AS BIGINT) FROM typed_reviews) AS b,
             (SELECT CAST(count(*) AS BIGINT) FROM silver) AS s)

WITH complete AS (
  SELECT * FROM typed_reviews
  WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
    AND star_rating IS NOT NULL AND review_date IS NOT NULL AND review_body IS NOT NULL),
in_range AS (SELECT * FROM complete WHERE star_rating BETWEEN 1 AND 5),
c AS (
  SELECT (SELECT count(*) FROM typed_reviews) AS b_rows, (SELECT count(DISTINCT review_id) FROM typed_reviews) AS b_keys,
         (SELECT count(*) FROM complete) AS c_rows, (SELECT count(DISTINCT review_id) FROM complete) AS c_keys,
         (SELECT count(*) FROM in_range) AS r_rows, (SELECT count(DISTINCT review_id) FROM in_range) AS r_keys,
         (SELECT count(*) FROM silver) AS s_rows)
SELECT 'bronze' AS layer, CAST(b_rows AS BIGINT) AS rows, CAST(b_keys AS BIGINT) AS distinct_review_ids, CAST(0 AS BIGINT) AS lost_rows FROM c
UNION ALL SELECT 'complete', c_rows, c_keys, b_rows - c_rows FROM c
UNION ALL SELECT 'in_range', r_rows, r_keys, c_rows - r_rows FROM c
UNION ALL SELECT 'silver', s_rows, s_rows, r_rows - s_rows FROM c

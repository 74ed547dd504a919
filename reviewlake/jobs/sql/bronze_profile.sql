SELECT
  CAST(count(*) AS BIGINT) AS row_count,
  CAST(17 AS INTEGER) AS column_count,
  CAST(count(DISTINCT review_id) AS BIGINT) AS distinct_reviews,
  CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products,
  min(review_date) AS min_review_date,
  max(review_date) AS max_review_date,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT review_id FROM typed_reviews GROUP BY review_id HAVING count(*) > 1))
    AS duplicate_reviews,
  CAST([] AS VARCHAR[]) AS missing_columns
FROM typed_reviews

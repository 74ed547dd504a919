WITH per_file AS (
  SELECT t.file_name,
         count(*) AS rows,
         count(*) FILTER (WHERE nullif(t.rating_text, '') IS NOT NULL
                          AND (t.star_rating IS NULL OR t.star_rating NOT BETWEEN 1 AND 5)) AS bad_ratings,
         count(*) FILTER (WHERE nullif(t.date_text, '') IS NOT NULL AND t.review_date IS NULL) AS bad_dates,
         count(*) FILTER (WHERE t.review_id IS NULL OR t.product_id IS NULL OR t.customer_id IS NULL
                          OR t.star_rating IS NULL OR t.review_date IS NULL OR t.review_body IS NULL) AS missing_required,
         count(*) FILTER (WHERE t.review_date < f.batch_date - INTERVAL 30 DAY) AS late_rows
  FROM typed_reviews t LEFT JOIN landing_files f USING (file_name)
  GROUP BY t.file_name
),
distinct_lines AS (
  SELECT file_name, count(*) AS n FROM (
    SELECT DISTINCT marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category,
           star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date,
           file_name FROM raw_reviews) GROUP BY file_name
)
SELECT f.file_name, f.batch_date, f.arrived_at,
       CAST(coalesce(p.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(p.bad_ratings, 0) AS BIGINT) AS bad_ratings,
       CAST(coalesce(p.bad_dates, 0) AS BIGINT) AS bad_dates,
       CAST(coalesce(p.missing_required, 0) AS BIGINT) AS missing_required,
       CAST(coalesce(p.rows, 0) - coalesce(d.n, 0) AS BIGINT) AS repeated_lines,
       CAST(coalesce(p.late_rows, 0) AS BIGINT) AS late_rows
FROM landing_files f LEFT JOIN per_file p USING (file_name) LEFT JOIN distinct_lines d USING (file_name)

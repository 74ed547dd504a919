SELECT r.review_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT r.file_name) AS BIGINT) AS files,
       CAST(count(DISTINCT [r.marketplace, r.customer_id, r.review_id, r.product_id, r.product_parent, r.product_title,
                            r.product_category, r.star_rating, r.helpful_votes, r.total_votes, r.vine,
                            r.verified_purchase, r.review_headline, r.review_body, r.review_date]) AS BIGINT) AS versions,
       min(f.arrived_at) AS first_arrived_at,
       max(f.arrived_at) AS last_arrived_at
FROM raw_reviews r LEFT JOIN landing_files f USING (file_name)
GROUP BY r.review_id
HAVING count(*) > 1

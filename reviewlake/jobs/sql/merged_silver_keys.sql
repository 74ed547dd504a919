-- Silver after merging every delivered file in arrival order, without the merge time.
SELECT marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category,
       star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date,
       file_name AS source_file
FROM merged_silver

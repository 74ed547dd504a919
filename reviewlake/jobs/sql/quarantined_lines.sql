-- Delivered lines that silver rejects, with a reason for each failing required field.
SELECT * FROM (
  SELECT marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category, star_rating,
         helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date, file_name,
         list_filter([
           CASE WHEN coalesce(review_id, '') = '' THEN 'review_id missing' END,
           CASE WHEN coalesce(product_id, '') = '' THEN 'product_id missing' END,
           CASE WHEN coalesce(customer_id, '') = '' THEN 'customer_id missing' END,
           CASE WHEN coalesce(star_rating, '') = '' THEN 'star_rating missing'
                WHEN NOT regexp_full_match(star_rating, '[+-]?[0-9]+') OR coalesce(try_cast(star_rating AS INTEGER), 0) NOT BETWEEN 1 AND 5
                THEN 'star_rating invalid' END,
           CASE WHEN coalesce(review_date, '') = '' THEN 'review_date missing'
                WHEN NOT regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(review_date, '%Y-%m-%d') IS NULL
                THEN 'review_date invalid' END,
           CASE WHEN coalesce(review_body, '') = '' THEN 'review_body missing' END], lambda x: x IS NOT NULL) AS reasons
  FROM raw_reviews)
WHERE len(reasons) > 0

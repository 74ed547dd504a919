-- The newest valid delivery of each review, miswritten ratings and dates repaired.
SELECT marketplace, customer_id, review_id, product_id, product_parent, product_title, product_category,
       CAST(rating AS FLOAT) AS star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body,
       day AS review_date, file_name AS source_file, repaired
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY arrived_at DESC NULLS LAST, file_name DESC NULLS LAST, total_votes DESC NULLS LAST, marketplace DESC NULLS LAST,
             customer_id DESC NULLS LAST, product_id DESC NULLS LAST, product_parent DESC NULLS LAST, product_title DESC NULLS LAST,
             product_category DESC NULLS LAST, rating DESC NULLS LAST, helpful_votes DESC NULLS LAST, vine DESC NULLS LAST,
             verified_purchase DESC NULLS LAST, review_headline DESC NULLS LAST, review_body DESC NULLS LAST, day DESC NULLS LAST,
             repaired ASC) AS rn
  FROM (
    SELECT * REPLACE (coalesce(vine = 'Y', false) AS vine, coalesce(verified_purchase = 'Y', false) AS verified_purchase),
           (star_rating IS NULL OR star_rating NOT BETWEEN 1 AND 5 OR review_date IS NULL) AS repaired,
           CASE WHEN star_rating BETWEEN 1 AND 5 THEN star_rating
                WHEN regexp_full_match(trim(rating_text, ' '), '[1-5](\.0+)?') THEN CAST(left(trim(rating_text, ' '), 1) AS INTEGER) END AS rating,
           CAST(coalesce(review_date,
             CASE WHEN regexp_full_match(trim(date_text, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(date_text, ' '), '%Y-%m-%d')
                  WHEN regexp_full_match(trim(date_text, ' '), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(trim(date_text, ' '), '%Y/%m/%d')
                  WHEN regexp_full_match(trim(date_text, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(date_text, ' '), '%d/%m/%Y')
             END) AS DATE) AS day
    FROM typed_reviews LEFT JOIN landing_files USING (file_name)
    WHERE review_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL AND review_body IS NOT NULL)
  WHERE rating IS NOT NULL AND day IS NOT NULL)
WHERE rn = 1

-- Every version of each review: a delivery that differs from the one before it starts one.
SELECT review_id, CAST(row_number() OVER (PARTITION BY review_id ORDER BY place) AS INTEGER) AS version,
       arrived_at AS valid_from, lead(arrived_at) OVER (PARTITION BY review_id ORDER BY place) AS valid_to,
       lead(place) OVER (PARTITION BY review_id ORDER BY place) IS NULL AS is_current,
       marketplace, customer_id, product_id, product_parent, product_title, product_category,
       star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date
FROM (
  SELECT *, lag(fields) OVER (PARTITION BY review_id ORDER BY place) AS fields_before
  FROM (
    SELECT *, (marketplace, customer_id, product_id, product_parent, product_title, product_category, star_rating, helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date)::VARCHAR AS fields,
           row_number() OVER (
      PARTITION BY review_id
      ORDER BY arrived_at ASC NULLS FIRST, file_name ASC NULLS FIRST, total_votes ASC NULLS FIRST, marketplace ASC NULLS FIRST,
             customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST, product_parent ASC NULLS FIRST, product_title ASC NULLS FIRST,
             product_category ASC NULLS FIRST, star_rating ASC NULLS FIRST, helpful_votes ASC NULLS FIRST, vine ASC NULLS FIRST,
             verified_purchase ASC NULLS FIRST, review_headline ASC NULLS FIRST, review_body ASC NULLS FIRST, review_date ASC NULLS FIRST) AS place
    FROM deliveries))
WHERE fields IS DISTINCT FROM fields_before

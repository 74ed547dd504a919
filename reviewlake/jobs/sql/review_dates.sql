SELECT nullif(raw_reviews.review_id, '') AS review_id, raw_reviews.review_date AS review_date_text,
       CASE WHEN regexp_full_match(raw_reviews.review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(raw_reviews.review_date, '%Y-%m-%d') AS DATE) END AS review_date
FROM raw_reviews

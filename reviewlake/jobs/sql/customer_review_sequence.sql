SELECT review_id, customer_id, review_date,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY review_date ASC, review_id ASC) AS INTEGER) AS review_seq
FROM gold

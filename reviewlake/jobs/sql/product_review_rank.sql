SELECT review_id, product_id, review_date,
       CAST(rank() OVER (PARTITION BY product_id ORDER BY review_date DESC) AS INTEGER) AS review_rank
FROM gold

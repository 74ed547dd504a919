SELECT review_id, sentiment_label,
       CASE WHEN row_number() OVER (PARTITION BY sentiment_label ORDER BY u, review_id)
                 <= round(count(*) OVER (PARTITION BY sentiment_label) * 0.2) THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, CAST(('0x' || substr(md5('stratify:42:' || review_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM gold)

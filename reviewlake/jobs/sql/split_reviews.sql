SELECT review_id, sentiment_label,
       CASE WHEN CAST(('0x' || substr(md5('split:42:' || review_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM gold

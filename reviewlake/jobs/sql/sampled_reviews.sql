SELECT * FROM gold
WHERE CAST(('0x' || substr(md5('sample:7:' || review_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.4

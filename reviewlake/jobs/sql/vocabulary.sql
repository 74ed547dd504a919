SELECT term, CAST(total_count AS BIGINT) AS total_count FROM gold_vocabulary

SELECT term, CAST(document_count AS BIGINT) AS document_count, idf FROM gold_vocabulary

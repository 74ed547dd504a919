SELECT review_id, term, CAST(count AS BIGINT) AS count
FROM gold_doc_terms WHERE term IN (SELECT term FROM gold_vocabulary)

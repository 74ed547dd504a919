SELECT sentiment_label, CAST(count(*) AS BIGINT) AS reviews FROM gold GROUP BY sentiment_label

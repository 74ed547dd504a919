SELECT sentiment_label, CAST(count(*) AS BIGINT) AS rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM gold GROUP BY sentiment_label

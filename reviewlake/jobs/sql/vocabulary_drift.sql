-- Terms in gold's vocabulary on 2015-06-01 or after all files, and their counts in both.
SELECT term, CASE WHEN rank_before > 50000 THEN 'entered' WHEN rank_after > 50000 THEN 'left' ELSE 'kept' END AS status,
       count_before, count_after, count_after - count_before AS count_change
FROM (
  SELECT *, CASE WHEN count_before = 0 THEN 50001 ELSE row_number() OVER (ORDER BY count_before DESC, term) END AS rank_before,
         CASE WHEN count_after = 0 THEN 50001 ELSE row_number() OVER (ORDER BY count_after DESC, term) END AS rank_after
  FROM (
    SELECT term, CAST(count(*) FILTER (WHERE side = 0) AS BIGINT) AS count_before,
           CAST(count(*) FILTER (WHERE side = 1) AS BIGINT) AS count_after
    FROM (
      SELECT side, unnest(list_concat(toks, list_transform(range(1, greatest(len(toks), 1)), lambda i: toks[i] || ' ' || toks[i + 1]))) AS term
      FROM (SELECT side, regexp_extract_all(lower(clean_text), '[\p{L}\p{N}_]{2,}') AS toks
            FROM (SELECT 0 AS side, clean_text FROM gold_before UNION ALL SELECT 1, clean_text FROM gold_after)))
    GROUP BY term))
WHERE rank_before <= 50000 OR rank_after <= 50000

WITH files AS (
  SELECT f.file_name, f.arrived_at, max(t.review_date) AS newest
  FROM landing_files f LEFT JOIN typed_reviews t USING (file_name)
  GROUP BY f.file_name, f.arrived_at),
marks AS (
  SELECT file_name,
         max(newest) OVER (ORDER BY arrived_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 30 DAY AS watermark
  FROM files)
SELECT t.file_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE t.review_date < m.watermark) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE t.review_date IS NULL) AS BIGINT) AS undated_rows
FROM typed_reviews t LEFT JOIN marks m USING (file_name)
GROUP BY t.file_name

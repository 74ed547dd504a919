-- One micro-batch per file in arrival order; the watermark before a file is the newest
-- review date of the earlier files minus 30 days, and rows dated before it are dropped.
WITH files AS (
  SELECT f.file_name, f.arrived_at, max(t.review_date) AS newest
  FROM landing_files f LEFT JOIN typed_reviews t USING (file_name)
  GROUP BY f.file_name, f.arrived_at),
marks AS (
  SELECT file_name,
         max(newest) OVER (ORDER BY arrived_at, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 30 DAY AS watermark
  FROM files)
SELECT t.review_date, t.marketplace, CAST(count(*) AS BIGINT) AS reviews
FROM typed_reviews t JOIN marks m USING (file_name)
WHERE t.review_date IS NOT NULL AND (m.watermark IS NULL OR t.review_date >= m.watermark)
GROUP BY t.review_date, t.marketplace

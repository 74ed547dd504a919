WITH per_run AS (
  SELECT lower(trim(run_name, ' ')) AS stage, key, run_id,
         max(logged_at) AS t, arg_max(value_num, (logged_at, value_num)) AS v
  FROM experiment_runs
  WHERE lower(trim(run_name, ' ')) IN ('bronze_ingest', 'bronze_validation', 'silver_refine', 'gold_build')
    AND value_num IS NOT NULL
  GROUP BY ALL)
SELECT stage, key, CAST(count(*) AS BIGINT) AS runs, min(v) AS min_value, max(v) AS max_value,
       arg_max(v, (t, v)) AS latest_value, max(t) AS last_logged_at
FROM per_run GROUP BY stage, key

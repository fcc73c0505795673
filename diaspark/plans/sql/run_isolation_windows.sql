WITH
win0 AS (SELECT id AS run_id, UNNEST(range(1, len(isolation_windows) + 1)) AS window_index, UNNEST(isolation_windows) AS w
  FROM (SELECT DISTINCT id, isolation_windows FROM run_files)),
win AS (SELECT run_id, CAST(window_index AS INTEGER) AS window_index, w."start" AS window_start, w."end" AS window_end,
  LAG(w."end") OVER (PARTITION BY run_id ORDER BY window_index) AS prev_end FROM win0)
SELECT run_id, window_index, window_start, window_end,
  COALESCE(window_start IS NOT NULL AND window_end IS NOT NULL AND window_start < window_end AND (window_index = 1 OR COALESCE(window_start = prev_end, FALSE)), FALSE) AS valid
FROM win

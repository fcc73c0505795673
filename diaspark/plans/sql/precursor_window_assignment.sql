WITH
win0 AS (SELECT id AS run_id, UNNEST(range(1, len(isolation_windows) + 1)) AS window_index, UNNEST(isolation_windows) AS w
  FROM (SELECT DISTINCT id, isolation_windows FROM run_files)),
win AS (SELECT run_id, CAST(window_index AS INTEGER) AS window_index, w."start" AS window_start, w."end" AS window_end,
  LAG(w."end") OVER (PARTITION BY run_id ORDER BY window_index) AS prev_end FROM win0),
asg AS (SELECT win.run_id, pr.id AS precursor_id, win.window_index, win.window_start, win.window_end, pr.decoy
  FROM precursor pr JOIN win ON win.window_start <= pr.precursor_mz AND pr.precursor_mz < win.window_end - 0.0)
SELECT run_id, precursor_id, window_index, window_start, window_end FROM asg

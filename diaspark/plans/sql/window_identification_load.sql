WITH
feat AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
sc AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE score END AS score, CASE WHEN lower(CAST(pvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pvalue END AS pvalue, CASE WHEN lower(CAST(qvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qvalue END AS qvalue, CASE WHEN lower(CAST(pep AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pep END AS pep, rank FROM score_ms2),
pgs AS (SELECT sc.run_id, sc.feature_id, f.precursor_id, sc.score, sc.qvalue, sc.rank, f.exp_rt, f.delta_rt FROM sc JOIN feat f ON f.run_id = sc.run_id AND f.id = sc.feature_id),
det AS (SELECT DISTINCT run_id, precursor_id FROM pgs WHERE rank = 1 AND qvalue < 0.01),
win0 AS (SELECT id AS run_id, UNNEST(range(1, len(isolation_windows) + 1)) AS window_index, UNNEST(isolation_windows) AS w
  FROM (SELECT DISTINCT id, isolation_windows FROM run_files)),
win AS (SELECT run_id, CAST(window_index AS INTEGER) AS window_index, w."start" AS window_start, w."end" AS window_end,
  LAG(w."end") OVER (PARTITION BY run_id ORDER BY window_index) AS prev_end FROM win0),
asg AS (SELECT win.run_id, pr.id AS precursor_id, win.window_index, win.window_start, win.window_end, pr.decoy
  FROM precursor pr JOIN win ON win.window_start <= pr.precursor_mz AND pr.precursor_mz < win.window_end - 0.0),
per AS (SELECT a.run_id, a.window_index, COUNT(DISTINCT a.precursor_id) AS library_targets,
  COUNT(DISTINCT CASE WHEN d.precursor_id IS NOT NULL THEN a.precursor_id END) AS identified
  FROM asg a LEFT JOIN det d ON d.run_id = a.run_id AND d.precursor_id = a.precursor_id WHERE a.decoy = 0 GROUP BY a.run_id, a.window_index)
SELECT w.run_id, w.window_index, COALESCE(per.library_targets, 0) AS library_targets, COALESCE(per.identified, 0) AS identified,
  CASE WHEN COALESCE(per.library_targets, 0) > 0 THEN per.identified / per.library_targets END AS share
FROM win w LEFT JOIN per ON per.run_id = w.run_id AND per.window_index = w.window_index

WITH
feat AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
sc AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE score END AS score, CASE WHEN lower(CAST(pvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pvalue END AS pvalue, CASE WHEN lower(CAST(qvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qvalue END AS qvalue, CASE WHEN lower(CAST(pep AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pep END AS pep, rank FROM score_ms2),
pgs AS (SELECT sc.run_id, sc.feature_id, f.precursor_id, sc.score, sc.qvalue, sc.rank, f.exp_rt, f.delta_rt FROM sc JOIN feat f ON f.run_id = sc.run_id AND f.id = sc.feature_id),
names AS (
  SELECT id AS run_id,
    split_part(regexp_replace(regexp_replace(filename, '^.*/', ''), '^\s+|\s+$', '', 'g'), '.', 1) AS run_name,
    acquired_at
  FROM (SELECT DISTINCT id, filename, acquired_at FROM run_files)),
named AS (
  SELECT n.run_id, n.run_name, (SELECT COUNT(DISTINCT m.run_id) FROM names m WHERE m.run_name = n.run_name) > 1 AS name_collision,
    n.acquired_at
  FROM names n),
st AS (SELECT pgs.run_id, COUNT(*) AS peak_groups,
  COUNT(DISTINCT CASE WHEN rank = 1 AND qvalue < 0.01 AND pr.decoy = 0 THEN precursor_id END) AS target_ids,
  COUNT(DISTINCT CASE WHEN rank = 1 AND qvalue < 0.01 AND pr.decoy = 1 THEN precursor_id END) AS decoy_ids,
  MEDIAN(CASE WHEN rank = 1 AND qvalue < 0.01 AND pr.decoy = 0 THEN abs(delta_rt) END) AS median_abs_delta_rt
  FROM pgs JOIN precursor pr ON pr.id = pgs.precursor_id GROUP BY pgs.run_id)
SELECT n.run_id, n.run_name, COALESCE(st.peak_groups, 0) AS peak_groups, COALESCE(st.target_ids, 0) AS target_ids,
  COALESCE(st.decoy_ids, 0) AS decoy_ids, st.median_abs_delta_rt FROM names n LEFT JOIN st ON st.run_id = n.run_id

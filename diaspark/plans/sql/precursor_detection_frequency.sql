WITH
feat AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
sc AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE score END AS score, CASE WHEN lower(CAST(pvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pvalue END AS pvalue, CASE WHEN lower(CAST(qvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qvalue END AS qvalue, CASE WHEN lower(CAST(pep AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pep END AS pep, rank FROM score_ms2),
pgs AS (SELECT sc.run_id, sc.feature_id, f.precursor_id, sc.score, sc.qvalue, sc.rank, f.exp_rt, f.delta_rt FROM sc JOIN feat f ON f.run_id = sc.run_id AND f.id = sc.feature_id),
st AS (SELECT precursor_id, COUNT(DISTINCT CASE WHEN qvalue < 0.01 THEN run_id END) AS runs_detected,
  MIN(qvalue) AS best_qvalue FROM pgs WHERE rank = 1 GROUP BY precursor_id)
SELECT p.id AS precursor_id, p.decoy, COALESCE(st.runs_detected, 0) AS runs_detected, st.best_qvalue FROM precursor p LEFT JOIN st ON st.precursor_id = p.id

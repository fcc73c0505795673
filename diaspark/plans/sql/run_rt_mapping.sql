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
bp AS (SELECT run_id, precursor_id, arg_min(exp_rt, feature_id) AS exp_rt FROM pgs WHERE rank = 1 AND qvalue < 0.01 GROUP BY run_id, precursor_id),
refid AS (SELECT run_id FROM names WHERE run_name = 'POOL_REF_long_gradient'),
tp AS (SELECT bp.* FROM bp JOIN precursor pr ON pr.id = bp.precursor_id WHERE pr.decoy = 0),
ref AS (SELECT precursor_id, exp_rt AS reference_rt FROM tp WHERE run_id IN (SELECT run_id FROM refid)),
fit AS (SELECT tp.run_id, COUNT(*) AS n, regr_slope(ref.reference_rt, tp.exp_rt) AS slope, regr_intercept(ref.reference_rt, tp.exp_rt) AS intercept, regr_r2(ref.reference_rt, tp.exp_rt) AS r2, var_pop(tp.exp_rt) AS vx FROM tp JOIN ref ON ref.precursor_id = tp.precursor_id WHERE tp.run_id NOT IN (SELECT run_id FROM refid) GROUP BY tp.run_id)
SELECT n.run_id, COALESCE(fit.n, 0) AS shared,
  CASE WHEN fit.n >= 2 AND fit.vx > 0 THEN fit.slope END AS slope, CASE WHEN fit.n >= 2 AND fit.vx > 0 THEN fit.intercept END AS intercept,
  CASE WHEN fit.n >= 2 AND fit.vx > 0 THEN fit.r2 END AS r2
FROM names n LEFT JOIN fit ON fit.run_id = n.run_id WHERE n.run_id NOT IN (SELECT run_id FROM refid)

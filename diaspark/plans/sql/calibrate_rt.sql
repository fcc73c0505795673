WITH
feat AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
sc AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE score END AS score, CASE WHEN lower(CAST(pvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pvalue END AS pvalue, CASE WHEN lower(CAST(qvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qvalue END AS qvalue, CASE WHEN lower(CAST(pep AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pep END AS pep, rank FROM score_ms2),
map AS (SELECT DISTINCT peptide_id, protein_id FROM peptide_protein_mapping),
pgs AS (SELECT sc.run_id, sc.feature_id, f.precursor_id, sc.score, sc.qvalue, sc.rank, f.exp_rt, f.delta_rt FROM sc JOIN feat f ON f.run_id = sc.run_id AND f.id = sc.feature_id),
bp AS (SELECT run_id, precursor_id, arg_min(exp_rt, feature_id) AS exp_rt FROM pgs WHERE rank = 1 AND qvalue < 0.01 GROUP BY run_id, precursor_id),
anc AS (SELECT pr.id AS precursor_id, pr.library_rt FROM precursor pr WHERE pr.decoy = 0 AND pr.peptide_id IN (
  SELECT map.peptide_id FROM map JOIN protein p ON p.id = map.protein_id WHERE starts_with(p.protein_accession, 'RTKIT_STANDARD'))),
fit AS (SELECT bp.run_id, COUNT(*) AS n, regr_slope(bp.exp_rt, anc.library_rt) AS slope, regr_intercept(bp.exp_rt, anc.library_rt) AS intercept, regr_r2(bp.exp_rt, anc.library_rt) AS r2, var_pop(anc.library_rt) AS vx FROM bp JOIN anc ON anc.precursor_id = bp.precursor_id GROUP BY bp.run_id)
SELECT r.id AS run_id, COALESCE(fit.n, 0) AS anchors,
  CASE WHEN fit.n >= 2 AND fit.vx > 0 THEN fit.slope END AS slope, CASE WHEN fit.n >= 2 AND fit.vx > 0 THEN fit.intercept END AS intercept,
  CASE WHEN fit.n >= 2 AND fit.vx > 0 THEN fit.r2 END AS r2, COALESCE(fit.n >= 2 AND fit.vx > 0 AND fit.r2 >= 0.7, FALSE) AS passed
FROM (SELECT DISTINCT id FROM run_files) r LEFT JOIN fit ON fit.run_id = r.id

WITH
ft AS (SELECT DISTINCT run_id, feature_id, transition_id,
    CASE WHEN lower(CAST(area_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE area_intensity END AS area_intensity,
    CASE WHEN lower(CAST(total_area_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE total_area_intensity END AS total_area_intensity,
    CASE WHEN lower(CAST(apex_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE apex_intensity END AS apex_intensity,
    CASE WHEN lower(CAST(total_mi AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE total_mi END AS total_mi,
    CASE WHEN lower(CAST(var_intensity_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_score END AS var_intensity_score,
    CASE WHEN lower(CAST(var_intensity_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_ratio_score END AS var_intensity_ratio_score,
    CASE WHEN lower(CAST(var_log_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_intensity END AS var_log_intensity,
    CASE WHEN lower(CAST(var_xcorr_coelution AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_coelution END AS var_xcorr_coelution,
    CASE WHEN lower(CAST(var_xcorr_shape AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_shape END AS var_xcorr_shape,
    CASE WHEN lower(CAST(var_log_sn_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_sn_score END AS var_log_sn_score,
    CASE WHEN lower(CAST(var_massdev_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_massdev_score END AS var_massdev_score,
    CASE WHEN lower(CAST(var_mi_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_score END AS var_mi_score,
    CASE WHEN lower(CAST(var_mi_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_ratio_score END AS var_mi_ratio_score,
    CASE WHEN lower(CAST(var_isotope_correlation_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_correlation_score END AS var_isotope_correlation_score,
    CASE WHEN lower(CAST(var_isotope_overlap_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_overlap_score END AS var_isotope_overlap_score
  FROM feature_transition),
feat AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
names AS (
  SELECT id AS run_id,
    split_part(regexp_replace(regexp_replace(filename, '^.*/', ''), '^\s+|\s+$', '', 'g'), '.', 1) AS run_name,
    acquired_at
  FROM (SELECT DISTINCT id, filename, acquired_at FROM run_files)),
named AS (
  SELECT n.run_id, n.run_name, (SELECT COUNT(DISTINCT m.run_id) FROM names m WHERE m.run_name = n.run_name) > 1 AS name_collision,
    n.acquired_at
  FROM names n),
tset AS (
  SELECT ft.run_id, ft.feature_id, ft.transition_id, f.precursor_id, ft.area_intensity, ft.total_area_intensity, ft.apex_intensity, ft.total_mi, ft.var_intensity_score, ft.var_intensity_ratio_score, ft.var_log_intensity, ft.var_xcorr_coelution, ft.var_xcorr_shape, ft.var_log_sn_score, ft.var_massdev_score, ft.var_mi_score, ft.var_mi_ratio_score, ft.var_isotope_correlation_score, ft.var_isotope_overlap_score,
    f.exp_rt AS rt_apex, f.left_width AS rt_start, f.right_width AS rt_end, pr.charge, pr.precursor_mz, pr.decoy, named.run_name AS file_id
  FROM ft JOIN feat f ON f.run_id = ft.run_id AND f.id = ft.feature_id
  JOIN precursor pr ON pr.id = f.precursor_id
  LEFT JOIN named ON named.run_id = ft.run_id),
mr AS (SELECT run_id, decoy, score FROM (SELECT run_id, decoy, var_xcorr_shape + var_isotope_correlation_score + var_mi_ratio_score + var_log_sn_score - var_xcorr_coelution - CAST(0.1 AS DOUBLE) * var_massdev_score AS score FROM tset) WHERE score IS NOT NULL),
cnt AS (SELECT run_id,
  SUM(CASE WHEN decoy = 0 AND score >= 1.0 THEN 1 ELSE 0 END) AS tp, SUM(CASE WHEN decoy = 1 AND score >= 1.0 THEN 1 ELSE 0 END) AS fp,
  SUM(CASE WHEN decoy = 0 AND score < 1.0 THEN 1 ELSE 0 END) AS fn, SUM(CASE WHEN decoy = 1 AND score < 1.0 THEN 1 ELSE 0 END) AS tn
  FROM mr GROUP BY ROLLUP (run_id)),
pr AS (SELECT run_id, tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r FROM cnt)
SELECT run_id, CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy, p AS precision, r AS recall,
  CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM pr

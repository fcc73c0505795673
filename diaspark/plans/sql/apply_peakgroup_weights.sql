WITH
feat AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
ms2 AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(area_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE area_intensity END AS area_intensity, CASE WHEN lower(CAST(apex_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE apex_intensity END AS apex_intensity, CASE WHEN lower(CAST(var_bseries_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_bseries_score END AS var_bseries_score, CASE WHEN lower(CAST(var_dotprod_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_dotprod_score END AS var_dotprod_score, CASE WHEN lower(CAST(var_intensity_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_score END AS var_intensity_score, CASE WHEN lower(CAST(var_isotope_correlation_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_correlation_score END AS var_isotope_correlation_score, CASE WHEN lower(CAST(var_isotope_overlap_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_overlap_score END AS var_isotope_overlap_score, CASE WHEN lower(CAST(var_library_corr AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_library_corr END AS var_library_corr, CASE WHEN lower(CAST(var_library_rmsd AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_library_rmsd END AS var_library_rmsd, CASE WHEN lower(CAST(var_log_sn_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_sn_score END AS var_log_sn_score, CASE WHEN lower(CAST(var_massdev_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_massdev_score END AS var_massdev_score, CASE WHEN lower(CAST(var_norm_rt_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_norm_rt_score END AS var_norm_rt_score, CASE WHEN lower(CAST(var_xcorr_coelution AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_coelution END AS var_xcorr_coelution, CASE WHEN lower(CAST(var_xcorr_shape AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_shape END AS var_xcorr_shape FROM feature_ms2),
apw AS (SELECT m.run_id, m.feature_id, f.precursor_id, pr.decoy,
  var_xcorr_shape + var_library_corr + CAST(0.5 AS DOUBLE) * var_log_sn_score - CAST(0.3 AS DOUBLE) * var_xcorr_coelution - CAST(0.02 AS DOUBLE) * var_norm_rt_score AS score
  FROM ms2 m JOIN feat f ON f.run_id = m.run_id AND f.id = m.feature_id JOIN precursor pr ON pr.id = f.precursor_id),
apr AS (SELECT *, CASE WHEN score IS NOT NULL THEN 1 END AS rank FROM apw),
aq_pts AS (
  SELECT run_id, score,
    SUM(CASE WHEN (rank = 1) AND decoy = 0 THEN 1 ELSE 0 END) AS t,
    SUM(CASE WHEN (rank = 1) AND decoy = 1 THEN 1 ELSE 0 END) AS d,
    SUM(CASE WHEN (rank = 1) THEN 1 ELSE 0 END) AS c
  FROM apr WHERE score IS NOT NULL GROUP BY ALL),
aq_cum AS (
  SELECT run_id, score, c,
    SUM(t) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tg,
    SUM(d) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS dg
  FROM aq_pts),
aq_fdr AS (
  SELECT run_id, score,
    CASE WHEN c = 0 THEN NULL WHEN tg = 0 THEN 1.0 ELSE LEAST(1.0, CAST(dg AS DOUBLE) / CAST(tg AS DOUBLE)) END AS fdr
  FROM aq_cum),
aq AS (
  SELECT run_id, score, COALESCE(MIN(fdr) OVER (PARTITION BY run_id ORDER BY score ROWS UNBOUNDED PRECEDING), 1.0) AS qvalue FROM aq_fdr)
SELECT apr.run_id, apr.feature_id, apr.score, CAST(apr.rank AS INTEGER) AS rank, aq.qvalue FROM apr LEFT JOIN aq ON aq.run_id = apr.run_id AND aq.score = apr.score

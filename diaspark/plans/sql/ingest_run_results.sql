WITH
t_feature AS (SELECT DISTINCT id, run_id, precursor_id, CASE WHEN lower(CAST(exp_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE exp_rt END AS exp_rt, CASE WHEN lower(CAST(norm_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE norm_rt END AS norm_rt, CASE WHEN lower(CAST(delta_rt AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE delta_rt END AS delta_rt, CASE WHEN lower(CAST(left_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE left_width END AS left_width, CASE WHEN lower(CAST(right_width AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE right_width END AS right_width FROM feature),
t_feature_ms2 AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(area_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE area_intensity END AS area_intensity, CASE WHEN lower(CAST(apex_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE apex_intensity END AS apex_intensity, CASE WHEN lower(CAST(var_bseries_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_bseries_score END AS var_bseries_score, CASE WHEN lower(CAST(var_dotprod_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_dotprod_score END AS var_dotprod_score, CASE WHEN lower(CAST(var_intensity_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_score END AS var_intensity_score, CASE WHEN lower(CAST(var_isotope_correlation_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_correlation_score END AS var_isotope_correlation_score, CASE WHEN lower(CAST(var_isotope_overlap_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_overlap_score END AS var_isotope_overlap_score, CASE WHEN lower(CAST(var_library_corr AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_library_corr END AS var_library_corr, CASE WHEN lower(CAST(var_library_rmsd AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_library_rmsd END AS var_library_rmsd, CASE WHEN lower(CAST(var_log_sn_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_sn_score END AS var_log_sn_score, CASE WHEN lower(CAST(var_massdev_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_massdev_score END AS var_massdev_score, CASE WHEN lower(CAST(var_norm_rt_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_norm_rt_score END AS var_norm_rt_score, CASE WHEN lower(CAST(var_xcorr_coelution AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_coelution END AS var_xcorr_coelution, CASE WHEN lower(CAST(var_xcorr_shape AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_shape END AS var_xcorr_shape FROM feature_ms2),
t_feature_transition AS (SELECT DISTINCT run_id, feature_id, transition_id,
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
t_score_ms2 AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE score END AS score, CASE WHEN lower(CAST(pvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pvalue END AS pvalue, CASE WHEN lower(CAST(qvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qvalue END AS qvalue, CASE WHEN lower(CAST(pep AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pep END AS pep, rank FROM score_ms2)
SELECT 'feature' AS table_name, x.run_id, COUNT(*) FILTER (WHERE x.run_id IN (SELECT id FROM run_files)) AS rows_kept,
  COUNT(*) FILTER (WHERE x.run_id NOT IN (SELECT id FROM run_files)) AS rows_quarantined FROM t_feature x GROUP BY x.run_id
UNION ALL
SELECT 'feature_ms2' AS table_name, x.run_id, COUNT(*) FILTER (WHERE x.run_id IN (SELECT id FROM run_files)) AS rows_kept,
  COUNT(*) FILTER (WHERE x.run_id NOT IN (SELECT id FROM run_files)) AS rows_quarantined FROM t_feature_ms2 x GROUP BY x.run_id
UNION ALL
SELECT 'feature_transition' AS table_name, x.run_id, COUNT(*) FILTER (WHERE x.run_id IN (SELECT id FROM run_files)) AS rows_kept,
  COUNT(*) FILTER (WHERE x.run_id NOT IN (SELECT id FROM run_files)) AS rows_quarantined FROM t_feature_transition x GROUP BY x.run_id
UNION ALL
SELECT 'score_ms2' AS table_name, x.run_id, COUNT(*) FILTER (WHERE x.run_id IN (SELECT id FROM run_files)) AS rows_kept,
  COUNT(*) FILTER (WHERE x.run_id NOT IN (SELECT id FROM run_files)) AS rows_quarantined FROM t_score_ms2 x GROUP BY x.run_id
UNION ALL
SELECT 'transition' AS table_name, CAST(NULL AS BIGINT) AS run_id, COUNT(*) AS rows_kept, CAST(0 AS BIGINT) AS rows_quarantined FROM (SELECT DISTINCT * FROM transition)
UNION ALL
SELECT 'precursor' AS table_name, CAST(NULL AS BIGINT) AS run_id, COUNT(*) AS rows_kept, CAST(0 AS BIGINT) AS rows_quarantined FROM (SELECT DISTINCT * FROM precursor)
UNION ALL
SELECT 'peptide' AS table_name, CAST(NULL AS BIGINT) AS run_id, COUNT(*) AS rows_kept, CAST(0 AS BIGINT) AS rows_quarantined FROM (SELECT DISTINCT * FROM peptide)
UNION ALL
SELECT 'peptide_protein_mapping' AS table_name, CAST(NULL AS BIGINT) AS run_id, COUNT(*) AS rows_kept, CAST(0 AS BIGINT) AS rows_quarantined FROM (SELECT DISTINCT * FROM peptide_protein_mapping)
UNION ALL
SELECT 'protein' AS table_name, CAST(NULL AS BIGINT) AS run_id, COUNT(*) AS rows_kept, CAST(0 AS BIGINT) AS rows_quarantined FROM (SELECT DISTINCT * FROM protein)
UNION ALL
SELECT 'score_peptide' AS table_name, CAST(NULL AS BIGINT) AS run_id, COUNT(*) AS rows_kept, CAST(0 AS BIGINT) AS rows_quarantined FROM (SELECT DISTINCT * FROM score_peptide)
UNION ALL
SELECT 'score_protein' AS table_name, CAST(NULL AS BIGINT) AS run_id, COUNT(*) AS rows_kept, CAST(0 AS BIGINT) AS rows_quarantined FROM (SELECT DISTINCT * FROM score_protein)

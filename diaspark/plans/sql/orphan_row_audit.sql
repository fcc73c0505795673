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
sc AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE score END AS score, CASE WHEN lower(CAST(pvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pvalue END AS pvalue, CASE WHEN lower(CAST(qvalue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qvalue END AS qvalue, CASE WHEN lower(CAST(pep AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE pep END AS pep, rank FROM score_ms2),
map AS (SELECT DISTINCT peptide_id, protein_id FROM peptide_protein_mapping),
spep AS (SELECT peptide_id, qvalue FROM score_peptide WHERE context = 'global'),
sprot AS (SELECT protein_id, qvalue FROM score_protein WHERE context = 'global'),
sp AS (SELECT DISTINCT map.peptide_id FROM map JOIN sprot ON sprot.protein_id = map.protein_id WHERE map.peptide_id IN (SELECT peptide_id FROM spep)),
o AS (
  SELECT run_id, 'no_feature' AS reason FROM ft WHERE NOT EXISTS (SELECT 1 FROM feat f WHERE f.run_id = ft.run_id AND f.id = ft.feature_id)
  UNION ALL SELECT run_id, 'no_transition' FROM ft WHERE transition_id NOT IN (SELECT id FROM transition)
  UNION ALL SELECT run_id, 'no_score' FROM feat f WHERE NOT EXISTS (SELECT 1 FROM sc WHERE sc.run_id = f.run_id AND sc.feature_id = f.id)
  UNION ALL SELECT run_id, 'score_without_feature' FROM sc WHERE NOT EXISTS (SELECT 1 FROM feat f WHERE f.run_id = sc.run_id AND f.id = sc.feature_id)
  UNION ALL SELECT run_id, 'no_precursor' FROM feat f WHERE precursor_id NOT IN (SELECT id FROM precursor)
  UNION ALL SELECT f.run_id, 'no_global_score' FROM feat f JOIN precursor pr ON pr.id = f.precursor_id WHERE pr.peptide_id NOT IN (SELECT peptide_id FROM sp))
SELECT run_id, reason, COUNT(*) AS rows FROM o GROUP BY run_id, reason

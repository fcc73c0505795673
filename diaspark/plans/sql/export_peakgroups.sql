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
ms2 AS (SELECT DISTINCT feature_id, run_id, CASE WHEN lower(CAST(area_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE area_intensity END AS area_intensity, CASE WHEN lower(CAST(apex_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE apex_intensity END AS apex_intensity, CASE WHEN lower(CAST(var_bseries_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_bseries_score END AS var_bseries_score, CASE WHEN lower(CAST(var_dotprod_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_dotprod_score END AS var_dotprod_score, CASE WHEN lower(CAST(var_intensity_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_score END AS var_intensity_score, CASE WHEN lower(CAST(var_isotope_correlation_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_correlation_score END AS var_isotope_correlation_score, CASE WHEN lower(CAST(var_isotope_overlap_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_overlap_score END AS var_isotope_overlap_score, CASE WHEN lower(CAST(var_library_corr AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_library_corr END AS var_library_corr, CASE WHEN lower(CAST(var_library_rmsd AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_library_rmsd END AS var_library_rmsd, CASE WHEN lower(CAST(var_log_sn_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_sn_score END AS var_log_sn_score, CASE WHEN lower(CAST(var_massdev_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_massdev_score END AS var_massdev_score, CASE WHEN lower(CAST(var_norm_rt_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_norm_rt_score END AS var_norm_rt_score, CASE WHEN lower(CAST(var_xcorr_coelution AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_coelution END AS var_xcorr_coelution, CASE WHEN lower(CAST(var_xcorr_shape AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_shape END AS var_xcorr_shape FROM feature_ms2),
map AS (SELECT DISTINCT peptide_id, protein_id FROM peptide_protein_mapping),
spep AS (SELECT peptide_id, qvalue FROM score_peptide WHERE context = 'global'),
sprot AS (SELECT protein_id, qvalue FROM score_protein WHERE context = 'global'),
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
pp AS (SELECT map.peptide_id, string_agg(DISTINCT p.protein_accession, ';' ORDER BY p.protein_accession) AS accs
  FROM map JOIN sprot ON sprot.protein_id = map.protein_id JOIN protein p ON p.id = map.protein_id WHERE sprot.qvalue < 0.01 GROUP BY map.peptide_id),
fr AS (SELECT run_id, feature_id, list_sort(list(DISTINCT transition_id)) AS tids FROM ft GROUP BY run_id, feature_id)
SELECT pgs.run_id, names.run_name, pgs.feature_id, pgs.precursor_id, pe.modified_sequence, pr.charge, pp.accs AS protein_accessions,
  pgs.exp_rt AS rt, ms2.area_intensity AS intensity, pgs.qvalue AS m_score, COALESCE(fr.tids, []) AS transition_ids
FROM pgs JOIN precursor pr ON pr.id = pgs.precursor_id
JOIN spep ON spep.peptide_id = pr.peptide_id JOIN pp ON pp.peptide_id = pr.peptide_id JOIN peptide pe ON pe.id = pr.peptide_id
LEFT JOIN ms2 ON ms2.run_id = pgs.run_id AND ms2.feature_id = pgs.feature_id
LEFT JOIN fr ON fr.run_id = pgs.run_id AND fr.feature_id = pgs.feature_id
LEFT JOIN names ON names.run_id = pgs.run_id
WHERE pgs.qvalue < 0.01 AND pr.decoy = 0 AND spep.qvalue < 0.01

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
fr AS (SELECT run_id, COUNT(*) AS n FROM ft GROUP BY run_id),
rf AS (SELECT DISTINCT id, acquired_at, ingested_at FROM run_files)
SELECT CAST(timezone('UTC', rf.acquired_at) AS DATE) AS day, COUNT(*) AS runs, SUM(COALESCE(fr.n, 0)) AS fragment_rows,
  SUM(CASE WHEN epoch(rf.ingested_at) - epoch(rf.acquired_at) > 86400 THEN 1 ELSE 0 END) AS late_runs
FROM rf LEFT JOIN fr ON fr.run_id = rf.id GROUP BY 1

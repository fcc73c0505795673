WITH
rft AS (SELECT DISTINCT * FROM feature_transition),
rf AS (SELECT DISTINCT run_id, id, right_width - left_width AS rt_length FROM feature),
j AS (SELECT rft.*, rf.rt_length FROM rft JOIN rf ON rf.run_id = rft.run_id AND rf.id = rft.feature_id)
SELECT run_id, 'var_intensity_score' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_intensity_score IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_intensity_score AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_intensity_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_score END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_intensity_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_score END) AS stddev, MIN(CASE WHEN lower(CAST(var_intensity_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_score END) AS min, MAX(CASE WHEN lower(CAST(var_intensity_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_score END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'var_intensity_ratio_score' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_intensity_ratio_score IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_intensity_ratio_score AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_intensity_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_ratio_score END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_intensity_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_ratio_score END) AS stddev, MIN(CASE WHEN lower(CAST(var_intensity_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_ratio_score END) AS min, MAX(CASE WHEN lower(CAST(var_intensity_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_intensity_ratio_score END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'var_log_intensity' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_log_intensity IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_log_intensity AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_log_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_intensity END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_log_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_intensity END) AS stddev, MIN(CASE WHEN lower(CAST(var_log_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_intensity END) AS min, MAX(CASE WHEN lower(CAST(var_log_intensity AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_intensity END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'var_xcorr_coelution' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_xcorr_coelution IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_xcorr_coelution AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_xcorr_coelution AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_coelution END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_xcorr_coelution AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_coelution END) AS stddev, MIN(CASE WHEN lower(CAST(var_xcorr_coelution AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_coelution END) AS min, MAX(CASE WHEN lower(CAST(var_xcorr_coelution AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_coelution END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'var_xcorr_shape' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_xcorr_shape IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_xcorr_shape AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_xcorr_shape AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_shape END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_xcorr_shape AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_shape END) AS stddev, MIN(CASE WHEN lower(CAST(var_xcorr_shape AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_shape END) AS min, MAX(CASE WHEN lower(CAST(var_xcorr_shape AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_xcorr_shape END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'var_log_sn_score' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_log_sn_score IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_log_sn_score AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_log_sn_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_sn_score END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_log_sn_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_sn_score END) AS stddev, MIN(CASE WHEN lower(CAST(var_log_sn_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_sn_score END) AS min, MAX(CASE WHEN lower(CAST(var_log_sn_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_log_sn_score END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'var_massdev_score' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_massdev_score IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_massdev_score AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_massdev_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_massdev_score END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_massdev_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_massdev_score END) AS stddev, MIN(CASE WHEN lower(CAST(var_massdev_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_massdev_score END) AS min, MAX(CASE WHEN lower(CAST(var_massdev_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_massdev_score END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'var_mi_score' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_mi_score IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_mi_score AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_mi_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_score END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_mi_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_score END) AS stddev, MIN(CASE WHEN lower(CAST(var_mi_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_score END) AS min, MAX(CASE WHEN lower(CAST(var_mi_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_score END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'var_mi_ratio_score' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_mi_ratio_score IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_mi_ratio_score AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_mi_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_ratio_score END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_mi_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_ratio_score END) AS stddev, MIN(CASE WHEN lower(CAST(var_mi_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_ratio_score END) AS min, MAX(CASE WHEN lower(CAST(var_mi_ratio_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_mi_ratio_score END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'var_isotope_correlation_score' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_isotope_correlation_score IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_isotope_correlation_score AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_isotope_correlation_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_correlation_score END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_isotope_correlation_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_correlation_score END) AS stddev, MIN(CASE WHEN lower(CAST(var_isotope_correlation_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_correlation_score END) AS min, MAX(CASE WHEN lower(CAST(var_isotope_correlation_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_correlation_score END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'var_isotope_overlap_score' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE var_isotope_overlap_score IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(var_isotope_overlap_score AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(var_isotope_overlap_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_overlap_score END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(var_isotope_overlap_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_overlap_score END) AS stddev, MIN(CASE WHEN lower(CAST(var_isotope_overlap_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_overlap_score END) AS min, MAX(CASE WHEN lower(CAST(var_isotope_overlap_score AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE var_isotope_overlap_score END) AS max FROM j GROUP BY run_id
UNION ALL
SELECT run_id, 'rt_length' AS feature_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE rt_length IS NULL) AS nulls, COUNT(*) FILTER (WHERE lower(CAST(rt_length AS VARCHAR)) IN ('nan', '-nan')) AS nans, AVG(CASE WHEN lower(CAST(rt_length AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE rt_length END) AS mean, STDDEV_POP(CASE WHEN lower(CAST(rt_length AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE rt_length END) AS stddev, MIN(CASE WHEN lower(CAST(rt_length AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE rt_length END) AS min, MAX(CASE WHEN lower(CAST(rt_length AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE rt_length END) AS max FROM j GROUP BY run_id

-- uses: score_fragments, quantify_precursors, quant_matrix, run_qc_metrics, run_rt_alignment_matrix
WITH
made AS (
  SELECT 'scored_fragments' AS result, run_id FROM score_fragments
  UNION ALL SELECT 'precursor_quantities', run_id FROM quantify_precursors
  UNION ALL SELECT 'quant_matrix', run_id FROM quant_matrix
  UNION ALL SELECT 'run_qc', run_id FROM run_qc_metrics
  UNION ALL SELECT 'aligned_peakgroups', run_id FROM run_rt_alignment_matrix)
SELECT result, run_id, COUNT(*) AS "rows" FROM made GROUP BY ALL

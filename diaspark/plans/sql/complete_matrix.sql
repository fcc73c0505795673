-- uses: calibrate_rt, precursor_window_assignment, quant_matrix, run_names
WITH
peak AS (SELECT DISTINCT run_id, scan_id, window_index, rt, mz, intensity FROM spectrum_peak WHERE ms_level = 2),
gap AS (
  SELECT m.*, r.run_id, r.run_name FROM (SELECT DISTINCT protein, peptide, precursor, charge, rt FROM quant_matrix) m CROSS JOIN run_names r
  WHERE NOT EXISTS (SELECT 1 FROM quant_matrix o WHERE o.run_id = r.run_id AND o.protein = m.protein AND o.peptide = m.peptide AND o.precursor = m.precursor AND o.charge = m.charge)),
highest AS (
  SELECT p.run_id, t.precursor_id, t.id, MAX(p.intensity) AS intensity
  FROM precursor_window_assignment a JOIN calibrate_rt c ON c.run_id = a.run_id AND c.passed JOIN precursor q ON q.id = a.precursor_id
  JOIN transition t ON t.precursor_id = q.id
  JOIN peak p ON p.run_id = a.run_id AND p.window_index = a.window_index
    AND abs(p.mz - t.product_mz) <= t.product_mz * 15e-6 AND abs(p.rt - (c.intercept + c.slope * q.library_rt)) <= 30
  GROUP BY ALL),
total AS (
  SELECT run_id, precursor_id, SUM(intensity) AS intensity
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, precursor_id ORDER BY intensity DESC) AS k FROM highest) WHERE k <= 3 GROUP BY ALL)
SELECT protein, peptide, precursor, charge, rt, run_id, run_name, intensity, FALSE AS filled FROM quant_matrix
UNION ALL
SELECT g.protein, g.peptide, g.precursor, g.charge, g.rt, g.run_id, g.run_name, t.intensity, TRUE
FROM gap g JOIN total t ON t.run_id = g.run_id AND t.precursor_id = g.precursor

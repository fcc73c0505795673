-- uses: calibrate_rt, precursor_window_assignment
WITH
peak AS (SELECT DISTINCT run_id, scan_id, ms_level, window_index, rt, mz, intensity FROM spectrum_peak),
target AS (
  SELECT a.run_id, a.precursor_id, a.window_index, q.precursor_mz, c.intercept + c.slope * q.library_rt AS expected
  FROM precursor_window_assignment a JOIN calibrate_rt c ON c.run_id = a.run_id AND c.passed JOIN precursor q ON q.id = a.precursor_id),
scan AS (
  SELECT p.run_id, x.precursor_id, p.scan_id, MIN(p.rt) AS rt, SUM(p.intensity) AS signal, COUNT(DISTINCT t.id) AS fragments
  FROM target x JOIN transition t ON t.precursor_id = x.precursor_id
  JOIN peak p ON p.run_id = x.run_id AND p.ms_level = 2 AND p.window_index = x.window_index
    AND abs(p.mz - t.product_mz) <= t.product_mz * 15e-6 AND abs(p.rt - x.expected) <= 300
  GROUP BY ALL HAVING signal > 0),
best AS (
  SELECT *, (SELECT SUM(o.signal) FROM scan o WHERE o.run_id = s.run_id AND o.precursor_id = s.precursor_id AND abs(o.rt - s.rt) <= 15) AS area
  FROM scan s WHERE NOT EXISTS (
    SELECT 1 FROM scan o WHERE o.run_id = s.run_id AND o.precursor_id = s.precursor_id AND abs(o.rt - s.rt) <= 15
      AND (o.signal > s.signal OR o.signal = s.signal AND (o.rt < s.rt OR o.rt = s.rt AND o.scan_id < s.scan_id)))),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, precursor_id ORDER BY signal DESC, rt, scan_id) AS position FROM best)
SELECT r.run_id, r.precursor_id, CAST(position AS INTEGER) AS position, r.rt AS apex_rt, signal AS apex_signal, fragments, area,
  COALESCE((SELECT SUM(p.intensity) FROM peak p WHERE p.run_id = r.run_id AND p.ms_level = 1 AND abs(p.rt - r.rt) <= 15
    AND abs(p.mz - q.precursor_mz) <= q.precursor_mz * 10e-6), 0.0) AS ms1_area
FROM ranked r JOIN precursor q ON q.id = r.precursor_id WHERE position <= 5

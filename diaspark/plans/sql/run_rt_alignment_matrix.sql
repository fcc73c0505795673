-- uses: export_peakgroups, run_rt_mapping, run_names
WITH
line AS (
  SELECT n.run_id, CASE WHEN m.run_id IS NULL THEN 1.0 ELSE m.slope END AS slope, CASE WHEN m.run_id IS NULL THEN 0.0 ELSE m.intercept END AS intercept
  FROM run_names n LEFT JOIN run_rt_mapping m ON m.run_id = n.run_id),
grp AS (
  SELECT e.*, s.score, l.intercept + l.slope * e.rt AS aligned_rt
  FROM export_peakgroups e JOIN line l ON l.run_id = e.run_id AND l.slope IS NOT NULL
  JOIN (SELECT DISTINCT run_id, feature_id, score FROM score_ms2) s ON s.run_id = e.run_id AND s.feature_id = e.feature_id),
seed AS (SELECT * FROM grp QUALIFY ROW_NUMBER() OVER (PARTITION BY precursor_id ORDER BY m_score, score DESC, run_id, feature_id) = 1),
near AS (
  SELECT g.*, s.run_id AS seed_run_id, g.aligned_rt - s.aligned_rt AS rt_deviation FROM grp g JOIN seed s ON s.precursor_id = g.precursor_id
  WHERE abs(g.aligned_rt - s.aligned_rt) <= 30
  QUALIFY ROW_NUMBER() OVER (PARTITION BY g.precursor_id, g.run_id ORDER BY g.m_score, g.score DESC, g.feature_id) = 1)
SELECT precursor_id, modified_sequence, charge, seed_run_id, run_id, run_name, feature_id, rt, rt_deviation, intensity FROM near

WITH scores AS {{gem_scores}}
SELECT * FROM {{complete_gems}} WHERE gem_id NOT IN (
  SELECT gem_id FROM scores
  WHERE score < (SELECT score * (1 + 1e-9) FROM scores ORDER BY score LIMIT 1 OFFSET 3))

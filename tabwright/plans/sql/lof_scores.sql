SELECT gem_id, score, IF(score < -1.5, -1, 1) AS label FROM {{gem_scores}}

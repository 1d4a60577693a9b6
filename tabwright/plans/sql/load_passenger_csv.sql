SELECT f[1]::BIGINT AS passenger_id, f[2]::BIGINT AS survived, f[3]::BIGINT AS pclass,
  f[4] AS full_name, f[5] AS sex, f[6]::DOUBLE AS age, f[7]::BIGINT AS sibsp,
  f[8]::BIGINT AS parch, f[9] AS ticket, f[10]::DOUBLE AS fare, f[11] AS cabin, f[12] AS embarked
FROM {{csv_rows}}
WHERE dataset = 'passengers'
  AND len([i FOR i IN [1, 2, 3, 7, 8] IF NOT regexp_full_match(f[i], '[+-]?\d+')]) = 0
  AND len([i FOR i IN [6, 10]
    IF NOT regexp_full_match(f[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')]) = 0

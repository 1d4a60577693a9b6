-- Passengers with every derived column.
WITH derived AS (
  SELECT * REPLACE (IF(isnan(age), NULL, age) AS age),
    regexp_extract_all(full_name, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS tokens,
    nullif(regexp_extract(full_name, ' ([A-Za-z]+)\.', 1), '') AS title,
    (cabin IS NOT NULL)::INT AS has_cabin,
    CASE WHEN sibsp + parch = 0 THEN 'YES' WHEN sibsp + parch > 0 THEN 'NO' END AS is_alone,
    sibsp + parch + 1 AS family_size, IF(isnan(age), NULL, age) * pclass AS age_pclass
  FROM passengers),
edges AS (SELECT quantile_cont(age_pclass, [0.25, 0.5, 0.75]::DOUBLE[]) AS q FROM derived)
SELECT derived.*, len([t FOR t IN tokens IF starts_with(t, 'Dr')])::INT AS n_dr,
  CASE WHEN age <= 21 THEN 'young' WHEN age < 50 THEN 'mature' WHEN age >= 50 THEN 'senior' END
    || CASE WHEN sex IN ('male', 'female') THEN sex END AS sex_cat,
  CASE WHEN age_pclass <= q[1] THEN 'D' WHEN age_pclass <= q[2] THEN 'C'
       WHEN age_pclass <= q[3] THEN 'B' WHEN age_pclass > q[3] THEN 'A' END AS age_pclass_cut
FROM derived, edges

SELECT passenger_id, has_cabin, is_alone, family_size, age_pclass, sex_cat, age_pclass_cut
FROM {{derived_passengers}}

"""Input table schemas and column groups. Column roles are always inferred from the data."""

APPLICATION_IDS = ["application_id", "employer_id"]
AMOUNT_COLUMNS = ["amt_income", "amt_credit", "amt_annuity", "amt_goods"]

SCHEMAS = {
    "passengers": """
        passenger_id bigint, survived bigint, pclass bigint, full_name string, sex string,
        age double, sibsp bigint, parch bigint, ticket string, fare double, cabin string,
        embarked string""",
    "applications": """
        application_id bigint, target bigint, employer_id bigint, contract_type string,
        gender string, owns_car string, owns_home string, flood_zone string, income_type string,
        education_type string, family_status string, housing_type string, wall_material string,
        occupation_type string, home_region string, sector string, clerk_note string,
        children bigint, household_size double, amt_income double, amt_credit double,
        amt_annuity double, amt_goods double, term_years bigint, prior_loans bigint,
        days_birth bigint, days_employed bigint, days_registered double, apply_hour bigint,
        car_age double, region_rating bigint, city_rating bigint, score_1 double, score_2 double,
        score_3 double, area_avg double, area_mode double, area_median double, floors_avg double,
        floors_max double, contacts_30d double, contacts_60d double, inquiries_month double,
        inquiries_year double, legacy_score double, flag_mobile bigint, flag_work_phone bigint,
        flag_email bigint, flag_guarantor bigint""",
    "gems": """
        gem_id bigint, carat double, cut string, color string, clarity string, depth_pct double,
        table_pct double, price bigint, length_mm double, width_mm double, height_mm double""",
    "course_reviews": """
        review_id bigint, course_id bigint, rating double, reviewed_at string, enrolled_at string,
        progress double, questions_asked bigint, questions_answered bigint""",
}

SELECT * FROM debt_type_crosswalk

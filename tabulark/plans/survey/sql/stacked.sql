FROM survey_sep UNION ALL BY NAME FROM survey_oct UNION ALL BY NAME FROM survey_nov

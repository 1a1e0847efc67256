SELECT * EXCLUDE (said_up, was_up),
       CASE WHEN said_up <> was_up THEN 'wrong' WHEN was_up THEN 'correct_up' ELSE 'correct_down' END AS outcome
FROM {{persistence_calls}}

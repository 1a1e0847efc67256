WITH shown AS (
    SELECT log_id,
           coalesce(patient_name, 'Usuário') AS name,
           coalesce(replace(logged_level, '_', ' '), 'Não especificado') AS level,
           CASE WHEN logged_level IN ('Insufficient_Weight', 'Normal_Weight') THEN 'maintain'
                WHEN logged_level IN ('Overweight_Level_I', 'Overweight_Level_II') THEN 'reduce'
                WHEN logged_level IN ('Obesity_Type_I', 'Obesity_Type_II', 'Obesity_Type_III') THEN 'lose_steadily'
                ELSE 'lose'
           END AS advice,
           [
               ['gender', gender],
               ['age', CASE WHEN isfinite(age) THEN printf('%.0f', age) END],
               ['height', CASE WHEN isfinite(height) THEN printf('%.2f', height) END],
               ['weight', CASE WHEN isfinite(weight) THEN printf('%.1f', weight) END],
               ['family_history', family_history],
               ['favc', favc],
               ['fcvc', CASE WHEN isfinite(fcvc) THEN printf('%.0f', fcvc) END],
               ['ncp', CASE WHEN isfinite(ncp) THEN printf('%.0f', ncp) END],
               ['caec', caec],
               ['smoke', smoke],
               ['ch2o', CASE WHEN isfinite(ch2o) THEN printf('%.0f', ch2o) END],
               ['scc', scc],
               ['faf', CASE WHEN isfinite(faf) THEN printf('%.0f', faf) END],
               ['tue', CASE WHEN isfinite(tue) THEN printf('%.0f', tue) END],
               ['calc', calc],
               ['mtrans', mtrans]
           ] AS answers
    FROM health_log
)
SELECT log_id,
       advice,
       array_to_string(
           [name, level, 'goal=' || advice] || [a[1] || '=' || coalesce(a[2], 'Não especificado') FOR a IN answers],
           '; '
       ) AS brief
FROM shown

SELECT row_id, centre_id, ra, fase, idade, sexo, ie, atingiu_pv, defasagem,
       TRY_CAST(replace(
           regexp_extract(COLUMNS('^(inde_.*|i[a-z]{2})$'), '^ *([+-]?\d+([.,]\d+)?) *$', 1), ',', '.'
       ) AS DOUBLE)
FROM students

-- Expects the table records, and the table fitted from which the fill values are taken.
SELECT record_id,
       coalesce(gender, (SELECT gender AS x FROM fitted GROUP BY x ORDER BY count(x) DESC, x LIMIT 1)) AS gender,
       coalesce(age, (SELECT median(age) FROM fitted)) AS age,
       coalesce(height, (SELECT median(height) FROM fitted)) AS height,
       coalesce(weight, (SELECT median(weight) FROM fitted)) AS weight,
       coalesce(family_history, (SELECT family_history AS x FROM fitted GROUP BY x ORDER BY count(x) DESC, x LIMIT 1))
           AS family_history,
       coalesce(favc, (SELECT favc AS x FROM fitted GROUP BY x ORDER BY count(x) DESC, x LIMIT 1)) AS favc,
       coalesce(fcvc, (SELECT median(fcvc) FROM fitted)) AS fcvc,
       coalesce(ncp, (SELECT median(ncp) FROM fitted)) AS ncp,
       coalesce(caec, (SELECT caec AS x FROM fitted GROUP BY x ORDER BY count(x) DESC, x LIMIT 1)) AS caec,
       coalesce(smoke, (SELECT smoke AS x FROM fitted GROUP BY x ORDER BY count(x) DESC, x LIMIT 1)) AS smoke,
       coalesce(ch2o, (SELECT median(ch2o) FROM fitted)) AS ch2o,
       coalesce(scc, (SELECT scc AS x FROM fitted GROUP BY x ORDER BY count(x) DESC, x LIMIT 1)) AS scc,
       coalesce(faf, (SELECT median(faf) FROM fitted)) AS faf,
       coalesce(tue, (SELECT median(tue) FROM fitted)) AS tue,
       coalesce(calc, (SELECT calc AS x FROM fitted GROUP BY x ORDER BY count(x) DESC, x LIMIT 1)) AS calc,
       coalesce(mtrans, (SELECT mtrans AS x FROM fitted GROUP BY x ORDER BY count(x) DESC, x LIMIT 1)) AS mtrans,
       obesity,
       (16 - list_count([
           age, height, weight, fcvc, ncp, ch2o, faf, tue
       ]) - list_count([
           gender, family_history, favc, caec, smoke, scc, calc, mtrans
       ]))::INT AS n_filled
FROM records

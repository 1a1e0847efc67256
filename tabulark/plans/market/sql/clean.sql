SELECT row_id,
       series_id,
       row_number() OVER (PARTITION BY series_id ORDER BY trade_date, row_id) - 1 AS row_no,
       * EXCLUDE (row_id, series_id, var_ratio, went_up),
       went_up::INT AS went_up
FROM {{typed_sheets}}
WHERE COLUMNS(* EXCLUDE (var_ratio)) IS NOT NULL AND went_up IN (0, 1)

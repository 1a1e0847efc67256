SELECT row_id,
       series_id,
       CASE WHEN regexp_full_match(date_text, ' *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}) *')
            THEN try_strptime(trim(date_text), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y'])::DATE
       END AS trade_date,
       TRY_CAST(regexp_extract(
           COLUMNS(* EXCLUDE (row_id, series_id, date_text, volume_text)), '^ *([+-]?\d+(\.\d+)?) *$', 1
       ) AS DOUBLE)
FROM market_sheets

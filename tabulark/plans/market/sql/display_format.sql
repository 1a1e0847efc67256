SELECT row_id,
       series_id,
       strftime(trade_date, '%d/%m/%Y') AS date_shown,
       replace(format('{:,}', printf('%.0f', last_price)::HUGEINT), ',', '.') AS last_shown,
       replace(format('{:,}', printf('%.0f', open_price)::HUGEINT), ',', '.') AS open_shown,
       replace(format('{:,}', printf('%.0f', high_price)::HUGEINT), ',', '.') AS high_shown,
       replace(format('{:,}', printf('%.0f', low_price)::HUGEINT), ',', '.') AS low_shown,
       replace(format('{:,}', printf('%.0f', vol)::HUGEINT), ',', '.') AS vol_shown,
       printf('%.0f', var_ratio * 10000)::DOUBLE / 10000 AS var_ratio,
       printf('%.0f', var_percent * 100)::DOUBLE / 100 AS var_percent,
       printf('%.0f', var_margin * 100)::DOUBLE / 100 AS var_margin,
       printf('%.0f', mm_5 * 100)::DOUBLE / 100 AS mm_5,
       printf('%.0f', mm_10 * 100)::DOUBLE / 100 AS mm_10,
       printf('%.0f', mm_21 * 100)::DOUBLE / 100 AS mm_21,
       trunc(coalesce(vol_move, 0))::BIGINT AS vol_move
FROM {{typed_sheets}}

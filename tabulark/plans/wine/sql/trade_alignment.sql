WITH cells AS (
    SELECT regexp_replace(trim(lower(strip_accents(country)), ' '), ' +', ' ', 'g') AS country_key,
           header[5:]::INT AS year, sheet_kind, header[:3] AS measure, amount
    FROM wine_trade UNPIVOT INCLUDE NULLS (amount FOR header IN (COLUMNS('^(qty|val)_')))
    WHERE sheet_kind IN ('imports', 'exports')
)
SELECT country_key,
       year,
       (sum(amount) FILTER (sheet_kind = 'imports' AND measure = 'qty'))::BIGINT AS import_quantity,
       (sum(amount) FILTER (sheet_kind = 'imports' AND measure = 'val'))::BIGINT AS import_value,
       (sum(amount) FILTER (sheet_kind = 'exports' AND measure = 'qty'))::BIGINT AS export_quantity,
       (sum(amount) FILTER (sheet_kind = 'exports' AND measure = 'val'))::BIGINT AS export_value
FROM cells
WHERE country_key <> ''
GROUP BY country_key, year

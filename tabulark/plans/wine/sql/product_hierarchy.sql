WITH lines AS (
    SELECT *,
           NOT coalesce(regexp_matches(control_code, '^[a-z]{2}_'), false) AS is_total,
           regexp_replace(trim(product_name, ' '), ' +', ' ', 'g') AS product
    FROM wine_products
), placed AS (
    SELECT *,
           last_value(CASE WHEN is_total THEN row_id END IGNORE NULLS)
               OVER (PARTITION BY district_id, sheet_kind ORDER BY line_no, row_id) AS parent_row_id
    FROM lines
), cells AS (
    FROM placed UNPIVOT INCLUDE NULLS (amount FOR header IN (COLUMNS('^y[0-9]+$')))
)
SELECT cells.row_id, header[2:]::INT AS year, cells.district_id, cells.sheet_kind, parent_row_id,
       parents.product AS category, cells.product, cells.is_total, amount
FROM cells LEFT JOIN lines AS parents ON parents.row_id = cells.parent_row_id

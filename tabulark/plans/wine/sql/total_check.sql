SELECT parent_row_id AS row_id,
       year,
       district_id,
       sheet_kind,
       count(*) FILTER (NOT is_total) AS n_children,
       coalesce(sum(amount) FILTER (is_total), 0)::BIGINT AS stated,
       coalesce(sum(amount) FILTER (NOT is_total), 0)::BIGINT AS children_sum,
       stated - children_sum AS difference
FROM {{product_hierarchy}}
WHERE parent_row_id IS NOT NULL
GROUP BY parent_row_id, year, district_id, sheet_kind
HAVING n_children > 0 AND difference <> 0

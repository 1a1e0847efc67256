WITH searched AS (
    SELECT lower(regexp_replace(concat_ws(' ', destaque_ieg, destaque_ida), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS text,
           unnest([
               'família', 'internet', 'transporte', 'fome', 'reforço', 'moradia', 'saúde', 'escola', 'violência',
               'emprego', 'educação', 'recursos', 'lições de casa'
           ]) AS keyword
    FROM students
)
SELECT keyword, count(*) AS n_rows FROM searched WHERE contains(text, keyword) GROUP BY keyword

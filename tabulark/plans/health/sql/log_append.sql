SELECT log_id, NULL::BIGINT AS form_id, * EXCLUDE (log_id) FROM health_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM health_log) + row_number() OVER (ORDER BY submitted_at, form_id),
       form_id,
       patient_name,
       CASE gender WHEN 'Masculino' THEN 'Male' WHEN 'Feminino' THEN 'Female' END,
       CASE WHEN isfinite(age) THEN age END,
       CASE WHEN isfinite(height) THEN height END,
       CASE WHEN isfinite(weight) THEN weight END,
       CASE family_history WHEN 'Sim' THEN 'yes' WHEN 'Não' THEN 'no' END,
       CASE favc WHEN 'Sim' THEN 'yes' WHEN 'Não' THEN 'no' END,
       CASE WHEN isfinite(fcvc) THEN fcvc END,
       CASE WHEN isfinite(ncp) THEN ncp END,
       CASE caec WHEN 'Não' THEN 'no' WHEN 'Às vezes' THEN 'Sometimes' WHEN 'Frequentemente' THEN 'Frequently'
                 WHEN 'Sempre' THEN 'Always' END,
       CASE smoke WHEN 'Sim' THEN 'yes' WHEN 'Não' THEN 'no' END,
       CASE WHEN isfinite(ch2o) THEN ch2o END,
       CASE scc WHEN 'Sim' THEN 'yes' WHEN 'Não' THEN 'no' END,
       CASE WHEN isfinite(faf) THEN faf END,
       CASE WHEN isfinite(tue) THEN tue END,
       CASE calc WHEN 'Não' THEN 'no' WHEN 'Às vezes' THEN 'Sometimes' WHEN 'Frequentemente' THEN 'Frequently'
                 WHEN 'Sempre' THEN 'Always' END,
       CASE mtrans WHEN 'Transporte Público' THEN 'Public_Transportation' WHEN 'Andar' THEN 'Walking'
                   WHEN 'Automóvel' THEN 'Automobile' WHEN 'Bicicleta' THEN 'Bike' WHEN 'Outros' THEN 'Other' END,
       NULL
FROM (SELECT DISTINCT * FROM health_forms)

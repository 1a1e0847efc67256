WITH checked AS (
    SELECT DISTINCT form_id, flatten([
        if(gender IN ('Masculino', 'Feminino'), [], ['gender']),
        if(age BETWEEN 14 AND 61 AND age = floor(age), [], ['age']),
        if(height BETWEEN 1 AND 2.5, [], ['height']),
        if(weight BETWEEN 30 AND 300, [], ['weight']),
        if(family_history IN ('Sim', 'Não'), [], ['family_history']),
        if(favc IN ('Sim', 'Não'), [], ['favc']),
        if(fcvc IN (1, 2, 3), [], ['fcvc']),
        if(ncp IN (1, 2, 3, 4), [], ['ncp']),
        if(caec IN ('Não', 'Às vezes', 'Frequentemente', 'Sempre'), [], ['caec']),
        if(smoke IN ('Sim', 'Não'), [], ['smoke']),
        if(ch2o IN (1, 2, 3), [], ['ch2o']),
        if(scc IN ('Sim', 'Não'), [], ['scc']),
        if(faf IN (0, 1, 2, 3), [], ['faf']),
        if(tue IN (0, 1, 2), [], ['tue']),
        if(calc IN ('Não', 'Às vezes', 'Frequentemente', 'Sempre'), [], ['calc']),
        if(mtrans IN ('Transporte Público', 'Andar', 'Automóvel', 'Bicicleta', 'Outros'), [], ['mtrans'])
    ]) AS broken
    FROM health_forms
)
SELECT form_id, len(broken) = 0 AS is_valid, broken FROM checked

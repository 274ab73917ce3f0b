WITH d AS (SELECT DISTINCT * FROM frequencia), k AS (SELECT CASE CAST(disciplina AS VARCHAR) WHEN 'disciplina_1' THEN 'lingua_portuguesa' WHEN 'disciplina_2' THEN 'ciencias' WHEN 'disciplina_4' THEN 'matematica' ELSE CAST(disciplina AS VARCHAR) END AS disciplina, frequencia FROM d WHERE disciplina IS NOT NULL AND CAST(disciplina AS VARCHAR) <> 'disciplina_3') SELECT disciplina, CAST(round_even(avg(CAST(frequencia AS DECIMAL(24,6))), 2) AS DOUBLE) AS frequencia FROM k GROUP BY 1

SELECT CAST(disciplina AS VARCHAR) AS codigo, count(*) AS linhas FROM frequencia WHERE disciplina IS NOT NULL AND trim(lower(CAST(disciplina AS VARCHAR))) NOT IN ('disciplina_1', 'disciplina_2', 'disciplina_3', 'disciplina_4') GROUP BY 1

WITH f AS (SELECT CAST(id_escola AS BIGINT) AS id_escola, lower(hex(id_aluno)) AS id_aluno, CAST(id_turma AS BIGINT) AS id_turma, CAST(data_inicio AS DATE) AS data_inicio, CAST(data_fim AS DATE) AS data_fim, CASE trim(lower(CAST(disciplina AS VARCHAR))) WHEN 'disciplina_1' THEN 'lingua_portuguesa' WHEN 'disciplina_2' THEN 'ciencias' WHEN 'disciplina_3' THEN 'ingles' WHEN 'disciplina_4' THEN 'matematica' END AS disciplina, CAST(frequencia AS DOUBLE) AS frequencia FROM frequencia) SELECT CAST(date_trunc('month', data_inicio) AS DATE) AS mes, disciplina, count(*) AS linhas, count(DISTINCT id_aluno) AS alunos, avg(CASE WHEN frequencia BETWEEN 0 AND 100 THEN frequencia END) AS frequencia_media FROM f WHERE data_inicio IS NOT NULL AND disciplina IS NOT NULL GROUP BY 1, 2

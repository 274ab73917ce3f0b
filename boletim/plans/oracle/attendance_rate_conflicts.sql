WITH f AS (SELECT CAST(id_escola AS BIGINT) AS id_escola, lower(hex(id_aluno)) AS id_aluno, CAST(id_turma AS BIGINT) AS id_turma, CAST(data_inicio AS DATE) AS data_inicio, CAST(data_fim AS DATE) AS data_fim, CASE trim(lower(CAST(disciplina AS VARCHAR))) WHEN 'disciplina_1' THEN 'lingua_portuguesa' WHEN 'disciplina_2' THEN 'ciencias' WHEN 'disciplina_3' THEN 'ingles' WHEN 'disciplina_4' THEN 'matematica' END AS disciplina, CAST(frequencia AS DOUBLE) AS frequencia FROM frequencia) SELECT id_escola, id_aluno, id_turma, data_inicio, data_fim, disciplina, count(*) AS linhas, count(DISTINCT frequencia) AS taxas, min(frequencia) AS menor, max(frequencia) AS maior FROM f GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(DISTINCT frequencia) > 1

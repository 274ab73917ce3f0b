WITH f AS (SELECT CAST(id_escola AS BIGINT) AS id_escola, lower(hex(id_aluno)) AS id_aluno, CAST(id_turma AS BIGINT) AS id_turma, CAST(data_inicio AS DATE) AS data_inicio, CAST(data_fim AS DATE) AS data_fim, CASE trim(lower(CAST(disciplina AS VARCHAR))) WHEN 'disciplina_1' THEN 'lingua_portuguesa' WHEN 'disciplina_2' THEN 'ciencias' WHEN 'disciplina_3' THEN 'ingles' WHEN 'disciplina_4' THEN 'matematica' END AS disciplina, CAST(frequencia AS DOUBLE) AS frequencia FROM frequencia), e AS (SELECT DISTINCT id_escola, bairro FROM (SELECT CAST(id_escola AS BIGINT) AS id_escola, CAST(bairro AS BIGINT) AS bairro FROM escola) WHERE id_escola IS NOT NULL AND bairro IS NOT NULL) SELECT e.bairro, count(DISTINCT f.id_escola) AS escolas, count(*) AS linhas, avg(CASE WHEN f.frequencia BETWEEN 0 AND 100 THEN f.frequencia END) AS frequencia_media FROM f JOIN e ON f.id_escola = e.id_escola GROUP BY e.bairro

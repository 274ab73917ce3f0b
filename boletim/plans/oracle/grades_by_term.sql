WITH a AS (SELECT lower(hex(id_aluno)) AS id_aluno, CAST(id_turma AS BIGINT) AS id_turma, CAST(frequencia AS DOUBLE) AS frequencia, try_cast(trim(CAST(bimestre AS VARCHAR)) AS INTEGER) AS bimestre, CAST(disciplina_1 AS DOUBLE) AS lingua_portuguesa, CAST(disciplina_2 AS DOUBLE) AS ciencias, CAST(disciplina_3 AS DOUBLE) AS ingles, CAST(disciplina_4 AS DOUBLE) AS matematica FROM avaliacao), l AS (SELECT bimestre, 'lingua_portuguesa' AS disciplina, lingua_portuguesa AS nota FROM a UNION ALL SELECT bimestre, 'ciencias', ciencias FROM a UNION ALL SELECT bimestre, 'ingles', ingles FROM a UNION ALL SELECT bimestre, 'matematica', matematica FROM a) SELECT bimestre, disciplina, count(CASE WHEN nota BETWEEN 0 AND 10 THEN nota END) AS notas, avg(CASE WHEN nota BETWEEN 0 AND 10 THEN nota END) AS media FROM l GROUP BY 1, 2

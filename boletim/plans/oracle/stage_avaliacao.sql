SELECT lower(hex(id_aluno)) AS id_aluno, CAST(id_turma AS BIGINT) AS id_turma, CAST(frequencia AS DOUBLE) AS frequencia, try_cast(trim(CAST(bimestre AS VARCHAR)) AS INTEGER) AS bimestre, CAST(disciplina_1 AS DOUBLE) AS lingua_portuguesa, CAST(disciplina_2 AS DOUBLE) AS ciencias, CAST(disciplina_3 AS DOUBLE) AS ingles, CAST(disciplina_4 AS DOUBLE) AS matematica FROM avaliacao

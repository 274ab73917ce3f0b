WITH t AS (SELECT CAST(ano AS INTEGER) AS ano, CAST(id_turma AS BIGINT) AS id_turma, trim(lower(CAST(id_aluno AS VARCHAR))) AS id_aluno FROM turma) SELECT id_aluno, count(DISTINCT id_turma) AS turmas, count(*) AS linhas, count(DISTINCT ano) AS anos FROM t WHERE id_aluno IS NOT NULL AND id_turma IS NOT NULL GROUP BY id_aluno HAVING count(DISTINCT id_turma) >= 2

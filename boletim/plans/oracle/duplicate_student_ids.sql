WITH s AS (SELECT lower(hex(id_aluno)) AS id_aluno, CAST(id_turma AS BIGINT) AS id_turma, trim(lower(CAST(faixa_etaria AS VARCHAR))) AS faixa_etaria, CAST(bairro AS BIGINT) AS bairro FROM aluno) SELECT id_aluno, count(*) AS linhas, count(DISTINCT id_turma) AS turmas, count(DISTINCT (id_turma, faixa_etaria, bairro)) AS variantes FROM s WHERE id_aluno IS NOT NULL GROUP BY id_aluno HAVING count(*) > 1

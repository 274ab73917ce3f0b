WITH c AS (SELECT * FROM aluno WHERE id_aluno IS NOT NULL AND id_turma IS NOT NULL AND faixa_etaria IS NOT NULL AND bairro IS NOT NULL), g AS (SELECT bairro, count(*) AS alunos FROM c GROUP BY 1) SELECT bairro, alunos, CAST(((20000 * alunos + (SELECT count(*) FROM c)) // (2 * (SELECT count(*) FROM c))) / 100.0 AS DECIMAL(5,2)) AS pct FROM g

WITH c AS (SELECT * FROM aluno WHERE id_aluno IS NOT NULL AND id_turma IS NOT NULL AND faixa_etaria IS NOT NULL AND bairro IS NOT NULL), g AS (SELECT faixa_etaria, count(*) AS alunos FROM c GROUP BY 1) SELECT faixa_etaria, alunos, CAST(((2000 * alunos + (SELECT count(*) FROM c)) // (2 * (SELECT count(*) FROM c))) / 10.0 AS DECIMAL(4,1)) AS pct FROM g

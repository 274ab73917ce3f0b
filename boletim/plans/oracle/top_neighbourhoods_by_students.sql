WITH c AS (SELECT * FROM aluno WHERE id_aluno IS NOT NULL AND id_turma IS NOT NULL AND faixa_etaria IS NOT NULL AND bairro IS NOT NULL), g AS (SELECT bairro, count(*) AS alunos FROM c GROUP BY 1) SELECT CAST(row_number() OVER (ORDER BY alunos DESC, bairro) AS INTEGER) AS posicao, bairro, alunos FROM g ORDER BY alunos DESC, bairro LIMIT 5

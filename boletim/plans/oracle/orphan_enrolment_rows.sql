WITH t AS (SELECT CAST(ano AS INTEGER) AS ano, CAST(id_turma AS BIGINT) AS id_turma, trim(lower(CAST(id_aluno AS VARCHAR))) AS id_aluno FROM turma), s AS (SELECT lower(hex(id_aluno)) AS id_aluno, CAST(id_turma AS BIGINT) AS id_turma, trim(lower(CAST(faixa_etaria AS VARCHAR))) AS faixa_etaria, CAST(bairro AS BIGINT) AS bairro FROM aluno) SELECT * FROM t WHERE id_aluno IS NOT NULL AND id_aluno NOT IN (SELECT id_aluno FROM s WHERE id_aluno IS NOT NULL)

SELECT lower(hex(id_aluno)) AS id_aluno, CAST(id_turma AS BIGINT) AS id_turma, trim(lower(CAST(faixa_etaria AS VARCHAR))) AS faixa_etaria, CAST(bairro AS BIGINT) AS bairro FROM aluno

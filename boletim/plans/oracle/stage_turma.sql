SELECT CAST(ano AS INTEGER) AS ano, CAST(id_turma AS BIGINT) AS id_turma, trim(lower(CAST(id_aluno AS VARCHAR))) AS id_aluno FROM turma

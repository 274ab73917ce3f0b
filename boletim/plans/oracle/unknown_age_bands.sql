WITH s AS (SELECT lower(hex(id_aluno)) AS id_aluno, CAST(id_turma AS BIGINT) AS id_turma, trim(lower(CAST(faixa_etaria AS VARCHAR))) AS faixa_etaria, CAST(bairro AS BIGINT) AS bairro FROM aluno) SELECT faixa_etaria, count(*) AS linhas FROM s WHERE faixa_etaria IS NOT NULL AND faixa_etaria NOT IN ('0-5', '6-10', '11-14', '15-17', '18+') GROUP BY 1

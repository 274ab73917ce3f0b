SELECT CAST(id_escola AS BIGINT) AS id_escola, CAST(bairro AS BIGINT) AS bairro FROM escola

-- Gold rows from Silver rows (a view named silver), in DuckDB SQL.
SELECT
    id_transacao, id_cliente,
    CASE WHEN cpf IS NULL THEN 'None.***.***-**'
         WHEN length(cpf) >= 11 THEN substr(cpf, 1, 3) || '.***.***-' || right(cpf, 2)
         ELSE substr(cpf, 1, 3) || '.***.***-**' END AS cpf,
    genero, idade, banco_origem_nome, banco_destino_nome, valor,
    strftime(data_transacao, '%d/%m/%Y') AS data_transacao,
    cidade, estado, profissao, escolaridade, emprestimo, fraude,
    tipo, hora_transacao, score_credito, clima, timestamp_carga, latitude, longitude,
    CAST(data_transacao AS DATE) AS data_part
FROM silver

-- Silver rows stated in DuckDB SQL over the landed tables, as an independent
-- statement of the cleaning and enrichment rules used by the tests.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_transacao ORDER BY "id_cliente" ASC NULLS LAST, "cpf" ASC NULLS LAST, "genero" ASC NULLS LAST, "idade" ASC NULLS LAST, "valor" ASC NULLS LAST, "tipo" ASC NULLS LAST, "banco_origem" ASC NULLS LAST, "banco_destino" ASC NULLS LAST, "data_transacao" ASC NULLS LAST, "hora_transacao" ASC NULLS LAST, "datahora" ASC NULLS LAST, "score_credito" ASC NULLS LAST, "clima" ASC NULLS LAST, "escolaridade" ASC NULLS LAST, "profissao" ASC NULLS LAST, "timestamp_carga" ASC NULLS LAST, "latitude" ASC NULLS LAST, "longitude" ASC NULLS LAST) AS _rn
    FROM transacoes
),
dedup AS (SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1),
valid AS (
    SELECT * FROM dedup
    WHERE valor > 0 AND length(cpf) = 14 AND contains(cpf, '.') AND contains(cpf, '-')
),
entries AS (
    SELECT row_number() OVER (ORDER BY id) - 1 AS _entry,
           CASE WHEN nome IS NULL OR microrregiao IS NULL OR microrregiao.mesorregiao IS NULL
                     OR microrregiao.mesorregiao."UF" IS NULL OR microrregiao.mesorregiao."UF".sigla IS NULL
                THEN 'Desconhecido' ELSE nome END AS cidade,
           CASE WHEN nome IS NULL OR microrregiao IS NULL OR microrregiao.mesorregiao IS NULL
                     OR microrregiao.mesorregiao."UF" IS NULL OR microrregiao.mesorregiao."UF".sigla IS NULL
                THEN '??' ELSE microrregiao.mesorregiao."UF".sigla END AS estado
    FROM municipios
),
n_entries AS (SELECT count(*) AS n FROM entries),
numbered AS (
    SELECT v.*, row_number() OVER (ORDER BY id_transacao) AS _row,
           (('0x' || substr(md5('geo:' || id_transacao), 1, 15))::BIGINT) % (SELECT n FROM n_entries) AS _entry
    FROM valid v
),
fraud_side AS (SELECT row_number() OVER (ORDER BY "Time" ASC NULLS FIRST, "V1" ASC NULLS FIRST, "V2" ASC NULLS FIRST, "V3" ASC NULLS FIRST, "V4" ASC NULLS FIRST, "V5" ASC NULLS FIRST, "V6" ASC NULLS FIRST, "V7" ASC NULLS FIRST, "V8" ASC NULLS FIRST, "V9" ASC NULLS FIRST, "V10" ASC NULLS FIRST, "V11" ASC NULLS FIRST, "V12" ASC NULLS FIRST, "V13" ASC NULLS FIRST, "V14" ASC NULLS FIRST, "V15" ASC NULLS FIRST, "V16" ASC NULLS FIRST, "V17" ASC NULLS FIRST, "V18" ASC NULLS FIRST, "V19" ASC NULLS FIRST, "V20" ASC NULLS FIRST, "V21" ASC NULLS FIRST, "V22" ASC NULLS FIRST, "V23" ASC NULLS FIRST, "V24" ASC NULLS FIRST, "V25" ASC NULLS FIRST, "V26" ASC NULLS FIRST, "V27" ASC NULLS FIRST, "V28" ASC NULLS FIRST, "Amount" ASC NULLS FIRST, "Class" ASC NULLS FIRST) AS _row, "Class" AS fraude FROM fraude_cartao),
loan_side AS (SELECT row_number() OVER (ORDER BY "job" ASC NULLS FIRST, "age" ASC NULLS FIRST, "marital" ASC NULLS FIRST, "education" ASC NULLS FIRST, "default" ASC NULLS FIRST, "balance" ASC NULLS FIRST, "housing" ASC NULLS FIRST, "loan" ASC NULLS FIRST, "contact" ASC NULLS FIRST, "day" ASC NULLS FIRST, "month" ASC NULLS FIRST, "duration" ASC NULLS FIRST, "campaign" ASC NULLS FIRST, "pdays" ASC NULLS FIRST, "previous" ASC NULLS FIRST, "poutcome" ASC NULLS FIRST, "deposit" ASC NULLS FIRST) AS _row, loan AS emprestimo FROM marketing_bancario),
silver AS (
    SELECT
        t.id_transacao, t.id_cliente, t.cpf, t.genero, t.idade,
        CAST(round(CAST(t.valor AS DOUBLE), 2) AS DECIMAL(12, 2)) AS valor,
        t.tipo,
        CASE WHEN regexp_full_match(t.data_transacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(t.data_transacao, '%Y-%m-%d') AS TIMESTAMP) END AS data_transacao,
        t.hora_transacao, t.score_credito, t.clima, t.escolaridade, t.profissao,
        t.timestamp_carga, t.latitude, t.longitude,
        CASE t.banco_origem WHEN '001' THEN 'Banco do Brasil' WHEN '237' THEN 'Bradesco'
             WHEN '104' THEN 'Caixa Econômica Federal' WHEN '341' THEN 'Itaú Unibanco'
             WHEN '033' THEN 'Santander' ELSE 'Desconhecido' END AS banco_origem_nome,
        CASE t.banco_destino WHEN '001' THEN 'Banco do Brasil' WHEN '237' THEN 'Bradesco'
             WHEN '104' THEN 'Caixa Econômica Federal' WHEN '341' THEN 'Itaú Unibanco'
             WHEN '033' THEN 'Santander' ELSE 'Desconhecido' END AS banco_destino_nome,
        e.cidade, e.estado,
        CAST(f.fraude AS BIGINT) AS fraude,
        l.emprestimo
    FROM numbered t
    JOIN entries e ON e._entry = t._entry
    LEFT JOIN fraud_side f ON f._row = t._row
    LEFT JOIN loan_side l ON l._row = t._row
)
SELECT * FROM silver

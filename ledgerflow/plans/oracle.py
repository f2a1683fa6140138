"""Reference SQL (DuckDB dialect) over the landed tables, as an independent
statement of what each query returns.  Tests compare the Spark jobs with it.

``silver.sql`` and ``gold_from_silver.sql`` state the layers; the constants
below state the reports over them.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).parent / "sql"


def silver_sql() -> str:
    return (_SQL / "silver.sql").read_text()


def gold_sql() -> str:
    return (_SQL / "gold_from_silver.sql").read_text()


def over_gold(body: str) -> str:
    """A query over views ``silver`` and ``gold`` defined from the landed tables."""
    silver = silver_sql().split("\nSELECT * FROM silver")[0]
    gold = gold_sql().split("\n", 1)[1]
    return f"{silver},\ngold AS (\n{gold}\n)\n{body}"


def layered(body: str) -> str:
    """``body`` after the CTEs ``dedup``, ``valid``, ``entries``, ``silver`` and ``gold``."""
    return over_gold(body)


BANK_NAME_CASE = """CASE {c} WHEN '001' THEN 'Banco do Brasil' WHEN '237' THEN 'Bradesco'
    WHEN '104' THEN 'Caixa Econômica Federal' WHEN '341' THEN 'Itaú Unibanco'
    WHEN '033' THEN 'Santander' ELSE 'Desconhecido' END"""

HOUR_CASE = """CASE WHEN regexp_full_match({c}, '([0-9]{{1,2}}):([0-9]{{2}})(:([0-9]{{2}}))?')
    AND CAST(regexp_extract({c}, '^([0-9]+)', 1) AS INT) BETWEEN 0 AND 23
    AND CAST(regexp_extract({c}, '^[0-9]+:([0-9]+)', 1) AS INT) BETWEEN 0 AND 59
    AND coalesce(CAST(nullif(regexp_extract({c}, '^[0-9]+:[0-9]+:([0-9]+)', 1), '') AS INT), 0) BETWEEN 0 AND 59
    THEN CAST(regexp_extract({c}, '^([0-9]+)', 1) AS INT) END"""

MASK_CASE = """CASE WHEN {c} IS NULL THEN 'None.***.***-**'
    WHEN length({c}) >= 11 THEN substr({c}, 1, 3) || '.***.***-' || right({c}, 2)
    ELSE substr({c}, 1, 3) || '.***.***-**' END"""

EVENT_TIME = """CASE WHEN regexp_full_match(substr(datahora, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(substr(datahora, 1, 19), '%Y-%m-%dT%H:%M:%S') END"""

EVENT_DATE = """CASE WHEN regexp_full_match(substr(datahora, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime(substr(datahora, 1, 10), '%Y-%m-%d') AS DATE) END"""

_RAW_ORDER = ", ".join(
    f'"{c}" ASC NULLS FIRST'
    for c in [
        "id_transacao", "id_cliente", "cpf", "genero", "idade", "valor", "tipo", "banco_origem", "banco_destino",
        "data_transacao", "hora_transacao", "datahora", "score_credito", "clima", "escolaridade", "profissao",
        "timestamp_carga", "latitude", "longitude",
    ]
)
GLOBAL_ROW_NUMBER_SQL = f"SELECT *, row_number() OVER (ORDER BY {_RAW_ORDER}) AS row_num FROM transacoes"

BANK_NAME_LOOKUP_SQL = f"""
SELECT codigo, {BANK_NAME_CASE.format(c='codigo')} AS nome
FROM (SELECT banco_origem AS codigo FROM transacoes UNION SELECT banco_destino FROM transacoes)
"""

MASK_CPF_SQL = f"SELECT cpf, {MASK_CASE.format(c='cpf')} AS cpf_mascarado FROM (SELECT DISTINCT cpf FROM transacoes)"

EXTRACT_HOUR_SQL = f"SELECT hora_transacao, {HOUR_CASE.format(c='hora_transacao')} AS hora FROM (SELECT DISTINCT hora_transacao FROM transacoes)"

LATE_ARRIVALS_SQL = f"""
SELECT CAST(timezone('UTC', timestamp_carga) AS DATE) AS dia_carga,
       CAST(date_diff('day', {EVENT_DATE}, CAST(timezone('UTC', timestamp_carga) AS DATE)) AS INT) AS atraso_dias,
       count(*) AS qtd
FROM transacoes GROUP BY 1, 2
"""

LOAD_QUALITY_BY_BATCH_SQL = f"""
SELECT timestamp_carga,
       count(*) AS linhas,
       count(*) - count(DISTINCT id_transacao) AS repetidas,
       count(*) FILTER (WHERE valor IS NULL OR valor <= 0) AS valor_invalido,
       count(*) FILTER (WHERE cpf IS NULL OR length(cpf) <> 14 OR NOT contains(cpf, '.') OR NOT contains(cpf, '-')) AS cpf_invalido,
       count(*) FILTER (WHERE banco_origem IS NULL OR banco_origem NOT IN ('001', '237', '104', '341', '033')) AS banco_desconhecido,
       count(*) FILTER (WHERE date_diff('day', {EVENT_DATE}, CAST(timezone('UTC', timestamp_carga) AS DATE)) > 1) AS atrasadas
FROM transacoes GROUP BY timestamp_carga
"""

SCORE_CONSISTENCY_SQL = """
WITH s AS (
    SELECT id_cliente, regexp_replace(score_credito, '^\\s+|\\s+$', '', 'g') AS v FROM transacoes
)
SELECT id_cliente, list_sort(list(DISTINCT v) FILTER (WHERE v IS NOT NULL)) AS valores, count(*) AS linhas
FROM s GROUP BY id_cliente
HAVING count(DISTINCT v) > 1
"""

SHARED_CPF_CUSTOMERS_SQL = """
SELECT cpf, count(DISTINCT id_cliente) AS clientes, count(*) AS linhas
FROM transacoes
WHERE regexp_full_match(cpf, '[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}')
GROUP BY cpf HAVING count(DISTINCT id_cliente) > 1
"""

MARKETING_LOAN_SHARE_BY_JOB_SQL = """
SELECT job, count(*) AS qtd,
       count(*) FILTER (WHERE loan = 'yes') AS com_emprestimo,
       count(*) FILTER (WHERE loan = 'no') AS sem_emprestimo,
       count(*) FILTER (WHERE loan IS NULL OR loan NOT IN ('yes', 'no')) AS outros,
       CAST(count(*) FILTER (WHERE loan = 'yes') AS DOUBLE) / count(*) AS share
FROM marketing_bancario GROUP BY job
"""

FRAUD_CLASS_BALANCE_SQL = """
SELECT "Class", count(*) AS linhas,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM fraude_cartao d WHERE d."Class" = f."Class")) AS distintas,
       avg("Amount") AS valor_medio, min("Time") AS tempo_min, max("Time") AS tempo_max
FROM fraude_cartao f GROUP BY "Class"
"""

MUNICIPALITY_ENTRIES = """
SELECT id,
       CASE WHEN nome IS NULL OR microrregiao IS NULL OR microrregiao.mesorregiao IS NULL
                 OR microrregiao.mesorregiao."UF" IS NULL OR microrregiao.mesorregiao."UF".sigla IS NULL
            THEN 'Desconhecido' ELSE nome END AS cidade,
       CASE WHEN nome IS NULL OR microrregiao IS NULL OR microrregiao.mesorregiao IS NULL
                 OR microrregiao.mesorregiao."UF" IS NULL OR microrregiao.mesorregiao."UF".sigla IS NULL
            THEN '??' ELSE microrregiao.mesorregiao."UF".sigla END AS estado
FROM municipios
"""

MUNICIPALITY_WEIGHTS_BY_STATE_SQL = f"""
SELECT estado, count(*) AS municipios, count(*) / sum(count(*)) OVER () AS peso
FROM ({MUNICIPALITY_ENTRIES}) GROUP BY estado
"""

COUNTER_TOTALS_SQL = """
SELECT dia, CAST(sum(coalesce(qtd, 0)) AS BIGINT) AS qtd
FROM (SELECT DISTINCT ON (id_registro) * FROM contador_incrementos)
GROUP BY dia
"""

UPDATE_DAILY_COUNTER_SQL = """
SELECT dia, CAST(sum(qtd) AS BIGINT) AS qtd FROM (
    SELECT dia, coalesce(qtd, 0) AS qtd FROM (SELECT DISTINCT ON (id_registro) * FROM contador_incrementos)
    UNION ALL SELECT '2026-12-02', 0
) GROUP BY dia
"""

_LATEST_ORDER = ", ".join(
    f'"{c}" ASC NULLS LAST'
    for c in [
        "id_cliente", "cpf", "genero", "idade", "valor", "tipo", "banco_origem", "banco_destino",
        "data_transacao", "hora_transacao", "datahora", "score_credito", "clima", "escolaridade", "profissao",
        "timestamp_carga", "latitude", "longitude",
    ]
)
INCREMENTAL_SILVER_UPSERT_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_transacao ORDER BY timestamp_carga DESC, {_LATEST_ORDER}) AS _rn
    FROM transacoes
)
SELECT id_transacao, id_cliente, cpf, CAST(round(CAST(valor AS DOUBLE), 2) AS DECIMAL(12, 2)) AS valor, timestamp_carga,
       {BANK_NAME_CASE.format(c='banco_origem')} AS banco_origem_nome,
       {BANK_NAME_CASE.format(c='banco_destino')} AS banco_destino_nome
FROM ranked
WHERE _rn = 1 AND valor > 0 AND length(cpf) = 14 AND contains(cpf, '.') AND contains(cpf, '-')
"""

INGEST_FRAUD_LABELS_SQL = """SELECT * EXCLUDE ("Class"), "Class" AS fraude, '2026-12-02' AS data_part FROM fraude_cartao"""

INGEST_MARKETING_SQL = "SELECT *, '2026-12-02' AS data_part FROM marketing_bancario"

BUILD_BRONZE_SQL = """
SELECT id_transacao, id_cliente, cpf, genero, idade,
       CAST(round(CAST(valor AS DOUBLE), 2) AS DECIMAL(12, 2)) AS valor,
       tipo, banco_origem, banco_destino,
       CASE WHEN regexp_full_match(data_transacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(data_transacao, '%Y-%m-%d') AS DATE) END AS data_transacao,
       hora_transacao, datahora, score_credito, clima, escolaridade, profissao, timestamp_carga, latitude, longitude
FROM transacoes
"""

# Reports over the gold view.
# Reports over the gold view, each after the layer CTEs.
REPORT_HEADLINE_SQL = layered("""
SELECT count(*) AS total_transacoes, CAST(coalesce(sum(fraude), 0) AS BIGINT) AS total_fraudes,
       100.0 * avg(fraude) AS taxa_fraude,
       CASE WHEN count(fraude) > 0 THEN printf('%.2f', round(CAST(100.0 * avg(fraude) AS DECIMAL(38, 10)), 2)) || '%' END AS taxa_fraude_texto
FROM gold""")

DAILY_COUNTS_BY_FRAUD_SQL = layered("SELECT data_part, fraude, count(*) AS qtd FROM gold GROUP BY ALL")

FRAUDS_BY_STATE_SQL = layered("""
SELECT estado, count(*) AS qtd_fraudes FROM gold WHERE fraude = 1 AND estado IS NOT NULL
GROUP BY estado ORDER BY qtd_fraudes DESC, estado""")

TRANSACTIONS_BY_HOUR_SQL = layered(f"""
SELECT hora, count(*) AS qtd_transacoes FROM (SELECT {HOUR_CASE.format(c='hora_transacao')} AS hora FROM gold)
WHERE hora IS NOT NULL GROUP BY hora ORDER BY hora""")

AVG_AMOUNT_BY_STATE_SQL = layered("""
SELECT estado, CAST(sum(valor) AS DOUBLE) / count(valor) AS valor FROM gold WHERE estado IS NOT NULL
GROUP BY estado ORDER BY estado""")

DISTINCT_BANK_NAMES_SQL = layered("""
SELECT banco_origem_nome AS banco_nome FROM gold UNION SELECT banco_destino_nome FROM gold""")

TOP_FRAUD_BANKS_SQL = layered("""
SELECT banco_origem_nome AS "Banco", count(*) AS "Fraudes" FROM gold
WHERE fraude = 1 AND banco_origem_nome IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10""")

PAYMENT_TYPE_COUNTS_SQL = layered("SELECT tipo, count(*) AS qtd FROM gold WHERE tipo IS NOT NULL GROUP BY tipo ORDER BY qtd DESC, tipo")

GEO_POINTS_SQL = layered("SELECT id_transacao, latitude, longitude FROM gold WHERE latitude IS NOT NULL AND longitude IS NOT NULL")

DISPLAY_DATE_ROUNDTRIP_SQL = layered("""
SELECT id_transacao, data_transacao, data_part, CAST(try_strptime(data_transacao, '%d/%m/%Y') AS DATE) AS data_lida FROM gold""")

DAILY_BANK_VOLUME_SQL = layered("""
SELECT data_part, banco_origem_nome, count(*) AS qtd, sum(valor) AS valor_total,
       count(fraude) AS rotuladas, count(*) FILTER (WHERE fraude = 1) AS fraudes
FROM gold GROUP BY ALL""")

BANK_FLOW_MATRIX_SQL = layered("""
SELECT banco_origem_nome, banco_destino_nome, count(*) AS qtd, sum(valor) AS valor_total FROM gold GROUP BY ALL""")

FRAUD_BY_STATE_CITY_ROLLUP_SQL = layered("""
SELECT CASE grouping(estado, cidade) WHEN 0 THEN 'cidade' WHEN 1 THEN 'estado' ELSE 'total' END AS nivel,
       estado, cidade, count(*) AS qtd, count(*) FILTER (WHERE fraude = 1) AS fraudes
FROM gold GROUP BY ROLLUP (estado, cidade)""")

GOLD_DATE_RANGE_REPORT_SQL = layered("""
SELECT data_part, count(*) AS qtd, count(*) FILTER (WHERE fraude = 1) AS fraudes, sum(valor) AS valor_total
FROM gold WHERE data_part BETWEEN DATE '2026-11-10' AND DATE '2026-11-16' GROUP BY data_part""")

FRAUD_RATE_BY_PAYMENT_TYPE_SQL = layered("""
, t AS (
    SELECT CASE WHEN tipo IS NULL THEN NULL
                WHEN lower(trim(nfc_normalize(tipo))) = 'pix' THEN 'PIX'
                WHEN lower(trim(nfc_normalize(tipo))) = 'cartão' THEN 'Cartão'
                WHEN lower(trim(nfc_normalize(tipo))) = 'ted' THEN 'TED'
                WHEN lower(trim(nfc_normalize(tipo))) = 'doc' THEN 'DOC'
                ELSE 'Outro' END AS tipo, fraude
    FROM gold
)
SELECT tipo, count(*) AS qtd, count(fraude) AS rotuladas, count(*) FILTER (WHERE fraude = 1) AS fraudes,
       CASE WHEN count(fraude) > 0 THEN 100.0 * count(*) FILTER (WHERE fraude = 1) / count(fraude) END AS taxa
FROM t GROUP BY tipo""")

AMOUNT_BOX_STATS_SQL = layered("""
, q AS (
    SELECT banco_origem_nome, fraude, count(*) AS n,
           quantile_cont(CAST(valor AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(valor AS DOUBLE), 0.5) AS mediana,
           quantile_cont(CAST(valor AS DOUBLE), 0.75) AS q3
    FROM gold WHERE valor IS NOT NULL GROUP BY ALL
)
SELECT q.banco_origem_nome, q.fraude, q.n, q.q1, q.mediana, q.q3,
       min(CAST(g.valor AS DOUBLE)) FILTER (WHERE CAST(g.valor AS DOUBLE) >= q.q1 - 1.5 * (q.q3 - q.q1)) AS bigode_inferior,
       max(CAST(g.valor AS DOUBLE)) FILTER (WHERE CAST(g.valor AS DOUBLE) <= q.q3 + 1.5 * (q.q3 - q.q1)) AS bigode_superior,
       count(*) FILTER (WHERE CAST(g.valor AS DOUBLE) < q.q1 - 1.5 * (q.q3 - q.q1) OR CAST(g.valor AS DOUBLE) > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN gold g ON g.banco_origem_nome = q.banco_origem_nome AND g.fraude IS NOT DISTINCT FROM q.fraude AND g.valor IS NOT NULL
GROUP BY ALL""")

FRAUD_RATE_BY_HOUR_SQL = layered(f"""
, h AS (SELECT {HOUR_CASE.format(c='hora_transacao')} AS hora, fraude FROM gold)
SELECT hora, count(*) AS qtd, count(fraude) AS rotuladas, count(*) FILTER (WHERE fraude = 1) AS fraudes,
       CASE WHEN count(fraude) > 0 THEN 100.0 * count(*) FILTER (WHERE fraude = 1) / count(fraude) END AS taxa
FROM h WHERE hora IS NOT NULL GROUP BY hora ORDER BY hora""")

FRAUD_RATE_BY_AGE_BAND_SQL = layered("""
, b AS (
    SELECT CASE WHEN idade BETWEEN 18 AND 25 THEN '18-25' WHEN idade BETWEEN 26 AND 35 THEN '26-35'
                WHEN idade BETWEEN 36 AND 45 THEN '36-45' WHEN idade BETWEEN 46 AND 60 THEN '46-60'
                WHEN idade BETWEEN 61 AND 120 THEN '61+' ELSE 'invalida' END AS faixa_etaria, fraude
    FROM gold
)
SELECT faixa_etaria, count(*) AS qtd, count(fraude) AS rotuladas, count(*) FILTER (WHERE fraude = 1) AS fraudes,
       CASE WHEN count(fraude) > 0 THEN 100.0 * count(*) FILTER (WHERE fraude = 1) / count(fraude) END AS taxa
FROM b GROUP BY faixa_etaria""")

BUILD_SILVER_SQL = layered("SELECT * FROM silver")

BUILD_GOLD_SQL = layered("SELECT * FROM gold")


# Queries over the dedup, valid, silver and gold views.
DEDUP_TRANSACTIONS_SQL = layered("SELECT * FROM dedup")

QUARANTINE_INVALID_TRANSACTIONS_SQL = layered("""
SELECT id_transacao, CASE WHEN valor IS NULL OR NOT valor > 0 THEN 'valor'
                          WHEN cpf IS NULL OR length(cpf) <> 14 THEN 'cpf_tamanho'
                          WHEN NOT contains(cpf, '.') OR NOT contains(cpf, '-') THEN 'cpf_pontuacao' END AS motivo
FROM dedup WHERE NOT (coalesce(valor > 0, false) AND coalesce(length(cpf) = 14, false)
                      AND coalesce(contains(cpf, '.') AND contains(cpf, '-'), false))""")

ASSIGN_LOCATION_SQL = layered("SELECT id_transacao, cidade, estado FROM silver")

ATTACH_FRAUD_LABEL_SQL = layered("SELECT s.id_transacao, n._row AS row_num, s.fraude FROM silver s JOIN numbered n USING (id_transacao)")

ATTACH_LOAN_FLAG_SQL = layered("SELECT s.id_transacao, n._row AS row_num, s.emprestimo FROM silver s JOIN numbered n USING (id_transacao)")

CLEANING_FUNNEL_SQL = layered("""
SELECT * FROM (VALUES
    ('recebidas', (SELECT count(*) FROM transacoes)),
    ('sem_repeticao', (SELECT count(*) FROM dedup)),
    ('valor_positivo', (SELECT count(*) FROM dedup WHERE valor > 0)),
    ('cpf_tamanho', (SELECT count(*) FROM dedup WHERE valor > 0 AND length(cpf) = 14)),
    ('cpf_pontuacao', (SELECT count(*) FROM silver)),
    ('com_rotulo', (SELECT count(fraude) FROM silver)),
    ('fraudes', (SELECT count(*) FROM silver WHERE fraude = 1)),
    ('com_emprestimo', (SELECT count(emprestimo) FROM silver))
) AS t(etapa, linhas)""")

CUSTOMER_ACTIVITY_SQL = layered(f"""
SELECT v.id_cliente, count(*) AS qtd, sum(s.valor) AS valor_total,
       CAST(sum(s.valor) AS DOUBLE) / count(*) AS valor_medio,
       min({EVENT_TIME.replace('datahora', 'v.datahora')}) AS primeira,
       max({EVENT_TIME.replace('datahora', 'v.datahora')}) AS ultima,
       count(DISTINCT s.banco_origem_nome) AS bancos_origem
FROM valid v JOIN silver s USING (id_transacao) GROUP BY v.id_cliente""")

CHECK_UNIQUE_IDS_SQL = layered("""
SELECT 'bronze' AS camada, count(*) - (SELECT count(*) FROM (SELECT DISTINCT id_transacao FROM transacoes)) AS violacoes FROM transacoes
UNION ALL SELECT 'silver', count(*) - count(DISTINCT id_transacao) FROM silver""")

CHECK_POSITIVE_AMOUNTS_SQL = layered("""
SELECT 'bronze' AS camada, count(*) FILTER (WHERE valor <= 0) AS violacoes FROM transacoes
UNION ALL SELECT 'silver', count(*) FILTER (WHERE valor <= 0) FROM silver""")

CHECK_CPF_FORMAT_SQL = layered("""
SELECT 'bronze' AS camada,
       count(*) FILTER (WHERE cpf IS NOT NULL AND NOT (contains(cpf, '.') AND contains(cpf, '-'))) AS sem_pontuacao,
       count(*) FILTER (WHERE cpf IS NOT NULL AND NOT regexp_matches(cpf, '[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}')) AS fora_do_padrao
FROM transacoes
UNION ALL
SELECT 'silver',
       count(*) FILTER (WHERE cpf IS NOT NULL AND NOT (contains(cpf, '.') AND contains(cpf, '-'))),
       count(*) FILTER (WHERE cpf IS NOT NULL AND NOT regexp_matches(cpf, '[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}'))
FROM silver""")

CHECK_ACCEPTED_BANKS_SQL = layered("""
SELECT 'bronze' AS camada, 'banco_origem' AS coluna, count(*) FILTER (WHERE banco_origem IS NULL OR banco_origem NOT IN ('001','237','104','341','033')) AS violacoes FROM transacoes
UNION ALL SELECT 'bronze', 'banco_destino', count(*) FILTER (WHERE banco_destino IS NULL OR banco_destino NOT IN ('001','237','104','341','033')) FROM transacoes
UNION ALL SELECT 'silver', 'banco_origem_nome', count(*) FILTER (WHERE banco_origem_nome IS NULL OR banco_origem_nome NOT IN ('Banco do Brasil','Bradesco','Caixa Econômica Federal','Itaú Unibanco','Santander','Desconhecido')) FROM silver
UNION ALL SELECT 'silver', 'banco_destino_nome', count(*) FILTER (WHERE banco_destino_nome IS NULL OR banco_destino_nome NOT IN ('Banco do Brasil','Bradesco','Caixa Econômica Federal','Itaú Unibanco','Santander','Desconhecido')) FROM silver""")




CUSTOMER_CREDIT_SCORE_SQL = """
SELECT id_cliente, CAST(300 + (('0x' || substr(md5('score42:' || id_cliente), 1, 15))::BIGINT) % 551 AS INT) AS score_credito
FROM (SELECT DISTINCT id_cliente FROM transacoes)
"""

_MISSING_SIDE_COLUMNS = "SELECT id_transacao, CAST(NULL AS BIGINT) AS fraude, CAST(NULL AS VARCHAR) AS emprestimo FROM silver"


_MARKETING = [
    ("age", True), ("job", False), ("marital", False), ("education", False), ("default", False),
    ("balance", True), ("housing", False), ("loan", False), ("contact", False), ("day", True),
    ("month", False), ("duration", True), ("campaign", True), ("pdays", True), ("previous", True),
    ("poutcome", False), ("deposit", False),
]
_FIELDS = """list_transform(regexp_extract_all({line}, '(?:^|,)("[^"]*"|[^,]*)', 1), lambda f: regexp_replace(f, '^"(.*)"$', '\\1'))"""
_CSV_LINES = f"""
WITH l AS (SELECT arquivo, num_linha, texto, regexp_replace(texto, '\\r$', '') AS line FROM linhas_csv),
h AS (
    SELECT arquivo, {_FIELDS.format(line="regexp_replace(line, '^\\x{FEFF}', '')")} AS header
    FROM l WHERE num_linha = 1
),
d AS (
    SELECT l.*, h.header, {_FIELDS.format(line="line")} AS fields
    FROM l LEFT JOIN h USING (arquivo) WHERE num_linha > 1
),
v AS (
    SELECT *, {", ".join(f"fields[list_position(header, '{c}')] AS \"_{c}\"" for c, _ in _MARKETING)},
           CASE WHEN line = '' THEN 'vazia'
                WHEN len(fields) <> 17 THEN 'campos'
                WHEN NOT ({" AND ".join(f"coalesce(regexp_full_match(\"_{c}\", '-?[0-9]+'), false)" for c, i in _MARKETING if i)}) THEN 'inteiro'
           END AS motivo
    FROM d
)
"""
PARSE_MARKETING_CSV_SQL = _CSV_LINES + f"""
SELECT arquivo, num_linha, {", ".join((f'TRY_CAST("_{c}" AS BIGINT)' if i else f'"_{c}"') + f' AS "{c}"' for c, i in _MARKETING)}
FROM v WHERE motivo IS NULL
"""
QUARANTINE_CSV_LINES_SQL = _CSV_LINES + "SELECT arquivo, num_linha, texto, motivo FROM v WHERE motivo IS NOT NULL"


DUPLICATE_CONFLICTS_SQL = """
WITH versions AS (
    SELECT id_transacao, valor, count(*) AS c, min(timestamp_carga) AS f, max(timestamp_carga) AS l
    FROM transacoes
    GROUP BY id_transacao, id_cliente, cpf, genero, idade, valor, tipo, banco_origem, banco_destino, data_transacao,
             hora_transacao, datahora, score_credito, clima, escolaridade, profissao, latitude, longitude
)
SELECT id_transacao, sum(c) AS copias, count(*) AS versoes, count(DISTINCT valor) AS valores,
       min(f) AS primeira_carga, max(l) AS ultima_carga
FROM versions GROUP BY id_transacao HAVING sum(c) > 1
"""

_DATA_QUALITY_CHECKS = """
, checks AS (
    SELECT 'bronze' AS camada, 'id_unico' AS verificacao, count(*) - (SELECT count(*) FROM (SELECT DISTINCT id_transacao FROM transacoes)) AS violacoes FROM transacoes
    UNION ALL SELECT 'bronze', 'valor_positivo', count(*) FILTER (WHERE valor <= 0) FROM transacoes
    UNION ALL SELECT 'bronze', 'cpf_pontuacao', count(*) FILTER (WHERE cpf IS NOT NULL AND NOT (contains(cpf, '.') AND contains(cpf, '-'))) FROM transacoes
    UNION ALL SELECT 'bronze', 'cpf_padrao', count(*) FILTER (WHERE cpf IS NOT NULL AND NOT regexp_matches(cpf, '[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}')) FROM transacoes
    UNION ALL SELECT 'bronze', 'banco_aceito', count(*) FILTER (WHERE banco_origem IS NULL OR banco_origem NOT IN ('001','237','104','341','033'))
                                            + count(*) FILTER (WHERE banco_destino IS NULL OR banco_destino NOT IN ('001','237','104','341','033')) FROM transacoes
    UNION ALL SELECT 'silver', 'id_unico', count(*) - count(DISTINCT id_transacao) FROM silver
    UNION ALL SELECT 'silver', 'valor_positivo', count(*) FILTER (WHERE valor <= 0) FROM silver
    UNION ALL SELECT 'silver', 'cpf_pontuacao', count(*) FILTER (WHERE cpf IS NOT NULL AND NOT (contains(cpf, '.') AND contains(cpf, '-'))) FROM silver
    UNION ALL SELECT 'silver', 'cpf_padrao', count(*) FILTER (WHERE cpf IS NOT NULL AND NOT regexp_matches(cpf, '[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}')) FROM silver
    UNION ALL SELECT 'silver', 'banco_aceito', count(*) FILTER (WHERE banco_origem_nome NOT IN ('Banco do Brasil','Bradesco','Caixa Econômica Federal','Itaú Unibanco','Santander','Desconhecido'))
                                            + count(*) FILTER (WHERE banco_destino_nome NOT IN ('Banco do Brasil','Bradesco','Caixa Econômica Federal','Itaú Unibanco','Santander','Desconhecido')) FROM silver
    UNION ALL SELECT 'gold', 'id_unico', count(*) - count(DISTINCT id_transacao) FROM gold
    UNION ALL SELECT 'gold', 'valor_positivo', count(*) FILTER (WHERE valor <= 0) FROM gold
    UNION ALL SELECT 'gold', 'banco_aceito', count(*) FILTER (WHERE banco_origem_nome NOT IN ('Banco do Brasil','Bradesco','Caixa Econômica Federal','Itaú Unibanco','Santander','Desconhecido'))
                                          + count(*) FILTER (WHERE banco_destino_nome NOT IN ('Banco do Brasil','Bradesco','Caixa Econômica Federal','Itaú Unibanco','Santander','Desconhecido')) FROM gold
)
SELECT camada, verificacao, CAST(violacoes AS BIGINT) AS violacoes FROM checks
"""


ENRICH_MISSING_SIDE_SQL = layered(_MISSING_SIDE_COLUMNS)
DAILY_MEDALLION_RUN_SQL = layered("SELECT * FROM gold")
RESTART_DAILY_RUN_SQL = DAILY_MEDALLION_RUN_SQL
DATA_QUALITY_REPORT_SQL = layered(_DATA_QUALITY_CHECKS)
LOAD_MUNICIPALITIES_SQL = MUNICIPALITY_ENTRIES
COUNTER_JSON_ROUNDTRIP_SQL = COUNTER_TOTALS_SQL

IMPOSSIBLE_TRAVEL_ALERTS_SQL = layered(f"""
SELECT * FROM (
    SELECT id_transacao, id_cliente, id_anterior, date_diff('second', antes, quando) AS segundos,
        2 * 6371.0 * asin(sqrt(least(1, pow(sin(radians(latitude - lat) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(longitude - lon) / 2), 2)))) AS km
    FROM (
        SELECT id_transacao, id_cliente, quando, latitude, longitude, lag(id_transacao) OVER w AS id_anterior,
            lag(quando) OVER w AS antes, lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon
        FROM (SELECT *, {EVENT_TIME} AS quando FROM valid)
        WHERE quando IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        WINDOW w AS (PARTITION BY id_cliente ORDER BY quando, id_transacao)
    ) WHERE id_anterior IS NOT NULL
) WHERE km > segundos / 4.0""")

ANONYMOUS_EXPORT_SQL = layered("""
SELECT genero, faixa_idade, estado, data_part, tipo, banco_origem_nome, banco_destino_nome, valor, fraude
FROM (
    SELECT *, list_unique(list(id_cliente) OVER (PARTITION BY genero, faixa_idade, estado)) AS clientes
    FROM (SELECT *, CASE WHEN idade >= 0 THEN (idade // 10 * 10) || '-' || (idade // 10 * 10 + 9) END AS faixa_idade FROM gold)
) WHERE clientes >= 5""")

ERASE_CUSTOMER_SQL = layered("""
SELECT * FROM gold WHERE id_cliente NOT IN (
    SELECT id_cliente FROM (SELECT id_cliente, count(*) AS n FROM transacoes GROUP BY ALL ORDER BY n DESC, id_cliente LIMIT 1))""")


TRANSACTION_HISTORY_FEATURES_SQL = layered(f"""
, timed AS (
    SELECT id_transacao, id_cliente, banco_destino, CAST(round(CAST(valor AS DOUBLE), 2) AS DECIMAL(12, 2)) AS valor,
        CAST(epoch({EVENT_TIME}) AS BIGINT) AS s
    FROM valid
)
SELECT id_transacao, s - max(s) OVER earlier AS segundos_anterior, count(*) OVER hour AS qtd_1h, count(*) OVER day AS qtd_24h,
    coalesce(sum(valor) OVER day, 0) AS soma_24h, count(*) OVER week AS qtd_7d,
    CAST(valor AS DOUBLE) / nullif(CAST(sum(valor) OVER week AS DOUBLE) / nullif(count(*) OVER week, 0), 0) AS razao_7d,
    count(*) OVER (PARTITION BY id_cliente, banco_destino ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 AS banco_novo
FROM timed WHERE s IS NOT NULL
WINDOW earlier AS (PARTITION BY id_cliente ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    hour AS (PARTITION BY id_cliente ORDER BY s RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
    day AS (PARTITION BY id_cliente ORDER BY s RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
    week AS (PARTITION BY id_cliente ORDER BY s RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
UNION ALL SELECT id_transacao, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM timed WHERE s IS NULL""")

FRAUD_PATTERNS_SQL = layered("""
, labelled AS (SELECT * FROM gold WHERE fraude IS NOT NULL)
, overall AS (SELECT count(*) AS n, count(*) FILTER (WHERE fraude = 1) AS f FROM labelled)
SELECT p.*, (fraudes / rotuladas) / (f / n) AS razao
FROM (
    SELECT genero, escolaridade, tipo, clima, banco_origem_nome, banco_destino_nome, estado,
        count(*) AS rotuladas, count(*) FILTER (WHERE fraude = 1) AS fraudes
    FROM labelled
    GROUP BY CUBE (genero, escolaridade, tipo, clima, banco_origem_nome, banco_destino_nome, estado)
    HAVING bit_count(GROUPING(genero, escolaridade, tipo, clima, banco_origem_nome, banco_destino_nome, estado)) BETWEEN 4 AND 6
        AND (GROUPING(genero) = 1 OR genero IS NOT NULL) AND (GROUPING(escolaridade) = 1 OR escolaridade IS NOT NULL)
        AND (GROUPING(tipo) = 1 OR tipo IS NOT NULL) AND (GROUPING(clima) = 1 OR clima IS NOT NULL)
        AND (GROUPING(banco_origem_nome) = 1 OR banco_origem_nome IS NOT NULL)
        AND (GROUPING(banco_destino_nome) = 1 OR banco_destino_nome IS NOT NULL) AND (GROUPING(estado) = 1 OR estado IS NOT NULL)
) p, overall
WHERE rotuladas * 100 >= n AND fraudes * n > f * rotuladas""")

RECOVER_REJECTED_TRANSACTIONS_SQL = layered(f"""
, rejected AS (
    SELECT id_transacao, CASE WHEN valor IS NULL OR NOT valor > 0 THEN 'valor' WHEN cpf IS NULL OR length(cpf) <> 14 THEN 'cpf_tamanho' ELSE 'cpf_pontuacao' END AS motivo
    FROM dedup WHERE id_transacao NOT IN (SELECT id_transacao FROM valid)
)
, usable AS (
    SELECT *, CASE WHEN length(cpf) = 14 AND contains(cpf, '.') AND contains(cpf, '-') THEN 'copia'
                   WHEN regexp_full_match(cpf, '[ .-]*([0-9][ .-]*){{11}}') THEN 'cpf' END AS origem
    FROM transacoes JOIN rejected USING (id_transacao) WHERE valor > 0
)
SELECT id_transacao, motivo, origem, id_cliente,
    CASE origem WHEN 'copia' THEN cpf ELSE regexp_replace(regexp_replace(cpf, '[^0-9]', '', 'g'), '(...)(...)(...)(..)', '\\1.\\2.\\3-\\4') END AS cpf,
    CAST(round(CAST(valor AS DOUBLE), 2) AS DECIMAL(12, 2)) AS valor, timestamp_carga
FROM usable WHERE origem IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY origem <> 'copia', {_LATEST_ORDER}) = 1""")

_PROFILE = ["genero", "idade", "escolaridade", "profissao", "score_credito"]
CUSTOMER_PROFILE_HISTORY_SQL = f"""
WITH loads AS (
    SELECT id_cliente, timestamp_carga,
        {", ".join(f"last({c} ORDER BY datahora, id_transacao, {c}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _PROFILE)}
    FROM transacoes GROUP BY id_cliente, timestamp_carga
), filled AS (
    SELECT id_cliente, timestamp_carga, {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _PROFILE)}
    FROM loads WINDOW w AS (PARTITION BY id_cliente ORDER BY timestamp_carga ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), changed AS (
    SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _PROFILE)} AS starts
    FROM filled WINDOW w AS (PARTITION BY id_cliente ORDER BY timestamp_carga)
)
SELECT id_cliente, row_number() OVER w AS versao, {", ".join(_PROFILE)}, timestamp_carga AS valido_de, lead(timestamp_carga) OVER w AS valido_ate
FROM changed WHERE starts WINDOW w AS (PARTITION BY id_cliente ORDER BY timestamp_carga)"""


def queries() -> dict[str, str]:
    """Query name to DuckDB SQL over the landed tables registered as views."""
    return {
        "transaction_history_features": TRANSACTION_HISTORY_FEATURES_SQL,
        "fraud_patterns": FRAUD_PATTERNS_SQL,
        "recover_rejected_transactions": RECOVER_REJECTED_TRANSACTIONS_SQL,
        "customer_profile_history": CUSTOMER_PROFILE_HISTORY_SQL,
        "impossible_travel_alerts": IMPOSSIBLE_TRAVEL_ALERTS_SQL,
        "anonymous_export": ANONYMOUS_EXPORT_SQL,
        "erase_customer": ERASE_CUSTOMER_SQL,
        "report_headline": REPORT_HEADLINE_SQL,
        "daily_counts_by_fraud": DAILY_COUNTS_BY_FRAUD_SQL,
        "frauds_by_state": FRAUDS_BY_STATE_SQL,
        "transactions_by_hour": TRANSACTIONS_BY_HOUR_SQL,
        "avg_amount_by_state": AVG_AMOUNT_BY_STATE_SQL,
        "distinct_bank_names": DISTINCT_BANK_NAMES_SQL,
        "top_fraud_banks": TOP_FRAUD_BANKS_SQL,
        "payment_type_counts": PAYMENT_TYPE_COUNTS_SQL,
        "geo_points": GEO_POINTS_SQL,
        "display_date_roundtrip": DISPLAY_DATE_ROUNDTRIP_SQL,
        "daily_bank_volume": DAILY_BANK_VOLUME_SQL,
        "bank_flow_matrix": BANK_FLOW_MATRIX_SQL,
        "fraud_by_state_city_rollup": FRAUD_BY_STATE_CITY_ROLLUP_SQL,
        "gold_date_range_report": GOLD_DATE_RANGE_REPORT_SQL,
        "fraud_rate_by_payment_type": FRAUD_RATE_BY_PAYMENT_TYPE_SQL,
        "amount_box_stats": AMOUNT_BOX_STATS_SQL,
        "fraud_rate_by_hour": FRAUD_RATE_BY_HOUR_SQL,
        "fraud_rate_by_age_band": FRAUD_RATE_BY_AGE_BAND_SQL,
        "build_silver": BUILD_SILVER_SQL,
        "build_gold": BUILD_GOLD_SQL,
        "dedup_transactions": DEDUP_TRANSACTIONS_SQL,
        "quarantine_invalid_transactions": QUARANTINE_INVALID_TRANSACTIONS_SQL,
        "assign_location": ASSIGN_LOCATION_SQL,
        "attach_fraud_label": ATTACH_FRAUD_LABEL_SQL,
        "attach_loan_flag": ATTACH_LOAN_FLAG_SQL,
        "cleaning_funnel": CLEANING_FUNNEL_SQL,
        "customer_activity": CUSTOMER_ACTIVITY_SQL,
        "check_unique_ids": CHECK_UNIQUE_IDS_SQL,
        "check_positive_amounts": CHECK_POSITIVE_AMOUNTS_SQL,
        "check_cpf_format": CHECK_CPF_FORMAT_SQL,
        "check_accepted_banks": CHECK_ACCEPTED_BANKS_SQL,
        "bank_name_lookup": BANK_NAME_LOOKUP_SQL,
        "mask_cpf": MASK_CPF_SQL,
        "extract_hour": EXTRACT_HOUR_SQL,
        "global_row_number": GLOBAL_ROW_NUMBER_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "load_quality_by_batch": LOAD_QUALITY_BY_BATCH_SQL,
        "score_consistency": SCORE_CONSISTENCY_SQL,
        "shared_cpf_customers": SHARED_CPF_CUSTOMERS_SQL,
        "marketing_loan_share_by_job": MARKETING_LOAN_SHARE_BY_JOB_SQL,
        "fraud_class_balance": FRAUD_CLASS_BALANCE_SQL,
        "municipality_weights_by_state": MUNICIPALITY_WEIGHTS_BY_STATE_SQL,
        "load_municipalities": LOAD_MUNICIPALITIES_SQL,
        "update_daily_counter": UPDATE_DAILY_COUNTER_SQL,
        "counter_json_roundtrip": COUNTER_JSON_ROUNDTRIP_SQL,
        "ingest_fraud_labels": INGEST_FRAUD_LABELS_SQL,
        "ingest_marketing": INGEST_MARKETING_SQL,
        "build_bronze": BUILD_BRONZE_SQL,
        "incremental_silver_upsert": INCREMENTAL_SILVER_UPSERT_SQL,
        "customer_credit_score": CUSTOMER_CREDIT_SCORE_SQL,
        "parse_marketing_csv": PARSE_MARKETING_CSV_SQL,
        "quarantine_csv_lines": QUARANTINE_CSV_LINES_SQL,
        "enrich_missing_side": ENRICH_MISSING_SIDE_SQL,
        "daily_medallion_run": DAILY_MEDALLION_RUN_SQL,
        "restart_daily_run": RESTART_DAILY_RUN_SQL,
        "duplicate_conflicts": DUPLICATE_CONFLICTS_SQL,
        "data_quality_report": DATA_QUALITY_REPORT_SQL,
    }

"""Declared schemas of the landed tables and of the three stored layers.

Column names are Portuguese because they are the data contract shared with the
upstream systems; they are kept as delivered.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(12, 2)
SUM_OF_AMOUNTS = T.DecimalType(22, 2)

# Landed transactions as delivered (table ``transacoes``).
RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("id_transacao", T.StringType()),
        T.StructField("id_cliente", T.StringType()),
        T.StructField("cpf", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("idade", T.IntegerType()),
        T.StructField("valor", T.FloatType()),
        T.StructField("tipo", T.StringType()),
        T.StructField("banco_origem", T.StringType()),
        T.StructField("banco_destino", T.StringType()),
        T.StructField("data_transacao", T.StringType()),
        T.StructField("hora_transacao", T.StringType()),
        T.StructField("datahora", T.StringType()),
        T.StructField("score_credito", T.StringType()),
        T.StructField("clima", T.StringType()),
        T.StructField("escolaridade", T.StringType()),
        T.StructField("profissao", T.StringType()),
        T.StructField("timestamp_carga", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields]


def _replace(schema: T.StructType, **types: T.DataType) -> T.StructType:
    return T.StructType(
        [T.StructField(f.name, types.get(f.name, f.dataType)) for f in schema.fields]
    )


# Bronze: landed rows, amount as exact cents, transaction day as a date.
BRONZE = _replace(RAW_TRANSACTIONS, valor=AMOUNT, data_transacao=T.DateType())
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

# Silver: validated, one row per id, enriched.
SILVER = T.StructType(
    [
        T.StructField("id_transacao", T.StringType()),
        T.StructField("id_cliente", T.StringType()),
        T.StructField("cpf", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("idade", T.IntegerType()),
        T.StructField("valor", AMOUNT),
        T.StructField("tipo", T.StringType()),
        T.StructField("data_transacao", T.TimestampType()),
        T.StructField("hora_transacao", T.StringType()),
        T.StructField("score_credito", T.StringType()),
        T.StructField("clima", T.StringType()),
        T.StructField("escolaridade", T.StringType()),
        T.StructField("profissao", T.StringType()),
        T.StructField("timestamp_carga", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("banco_origem_nome", T.StringType()),
        T.StructField("banco_destino_nome", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("fraude", T.LongType()),
        T.StructField("emprestimo", T.StringType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

# The columns Gold puts first, in this order; the rest follow in Silver order.
GOLD_PREFERRED = [
    "id_transacao",
    "id_cliente",
    "cpf",
    "genero",
    "idade",
    "banco_origem_nome",
    "banco_destino_nome",
    "valor",
    "data_transacao",
    "cidade",
    "estado",
    "profissao",
    "escolaridade",
    "emprestimo",
    "fraude",
]

_silver_types = {f.name: f.dataType for f in SILVER.fields}
_silver_types["data_transacao"] = T.StringType()
GOLD = T.StructType(
    [T.StructField(c, _silver_types[c]) for c in GOLD_PREFERRED]
    + [T.StructField(c, _silver_types[c]) for c in SILVER_COLUMNS if c not in GOLD_PREFERRED]
    + [T.StructField("data_part", T.DateType())]
)
GOLD_COLUMNS = [f.name for f in GOLD.fields]

# Card-fraud file rows (table ``fraude_cartao``).
FRAUD_FEATURES = [f"V{i}" for i in range(1, 29)]
FRAUD_CSV = T.StructType(
    [T.StructField("Time", T.DoubleType())]
    + [T.StructField(v, T.DoubleType()) for v in FRAUD_FEATURES]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.LongType())]
)
FRAUD_COLUMNS = [f.name for f in FRAUD_CSV.fields]

# Bank-marketing file rows (table ``marketing_bancario``), in file order.
MARKETING_INTEGER_FIELDS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
MARKETING_COLUMNS = [
    "age",
    "job",
    "marital",
    "education",
    "default",
    "balance",
    "housing",
    "loan",
    "contact",
    "day",
    "month",
    "duration",
    "campaign",
    "pdays",
    "previous",
    "poutcome",
    "deposit",
]
MARKETING_CSV = T.StructType(
    [
        T.StructField(c, T.LongType() if c in MARKETING_INTEGER_FIELDS else T.StringType())
        for c in MARKETING_COLUMNS
    ]
)

# Municipality records as nested structs (table ``municipios``).
_REGION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sigla", T.StringType()),
        T.StructField("nome", T.StringType()),
    ]
)
_STATE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sigla", T.StringType()),
        T.StructField("nome", T.StringType()),
        T.StructField("regiao", _REGION),
    ]
)
_MESO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("UF", _STATE),
    ]
)
_MICRO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("mesorregiao", _MESO),
    ]
)
MUNICIPALITIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("microrregiao", _MICRO),
    ]
)

# Daily-counter log entries (table ``contador_incrementos``).
COUNTER_LOG = T.StructType(
    [
        T.StructField("id_registro", T.LongType()),
        T.StructField("dia", T.StringType()),
        T.StructField("qtd", T.LongType()),
        T.StructField("gravado_em", T.TimestampType()),
    ]
)
COUNTER = T.StructType([T.StructField("dia", T.StringType()), T.StructField("qtd", T.LongType())])

# Raw lines of landed CSV files (table ``linhas_csv``).
CSV_LINES = T.StructType(
    [
        T.StructField("id_linha", T.LongType()),
        T.StructField("arquivo", T.StringType()),
        T.StructField("num_linha", T.IntegerType()),
        T.StructField("texto", T.StringType()),
    ]
)

PARSED_MARKETING = T.StructType(
    [T.StructField("arquivo", T.StringType()), T.StructField("num_linha", T.IntegerType())]
    + MARKETING_CSV.fields
)


def empty(spark, schema: T.StructType):
    """An empty DataFrame with ``schema``; built without touching any file."""
    return spark.createDataFrame([], schema)

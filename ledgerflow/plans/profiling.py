"""Profiles of the landed tables: repeated deliveries, late loads, per-load quality,
inconsistent customer attributes and the side files' make-up.

Two-level aggregations are used throughout: rows are first reduced per
(group, detail) with a map-side partial aggregation, then per group, so a key
holding a large share of the rows never sits in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.banks import ACCEPTED_CODES
from ledgerflow.functions.cpf import has_cpf_length, has_cpf_punctuation, is_well_formed_cpf
from ledgerflow.functions.dates import event_date, event_time


def bank_name_lookup(raw: DataFrame) -> DataFrame:
    """Every code text seen in either bank column (null included) with its name."""
    from ledgerflow.functions.banks import bank_name

    codes = raw.select(F.explode(F.array("banco_origem", "banco_destino")).alias("codigo")).distinct()
    return codes.select("codigo", bank_name(F.col("codigo")).alias("nome"))


def mask_table(raw: DataFrame) -> DataFrame:
    """Every distinct taxpayer number (null included) with its mask."""
    from ledgerflow.functions.cpf import mask_cpf

    return raw.select("cpf").distinct().select("cpf", mask_cpf(F.col("cpf")).alias("cpf_mascarado"))


def hour_table(raw: DataFrame) -> DataFrame:
    """Every distinct time text (null included) with the hour read from it."""
    from ledgerflow.functions.dates import extract_hour

    return raw.select("hora_transacao").distinct().select(
        "hora_transacao", extract_hour(F.col("hora_transacao")).alias("hora")
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once: copies, distinct versions ignoring the load
    stamp, distinct non-null amounts and the first and last load.  Repeated ids are found by
    a count of ids alone, so only their rows are compared column by column."""
    repeated = raw.groupBy("id_transacao").count().where("count > 1").select(F.col("id_transacao").alias("_id"))
    raw = raw.join(repeated, raw["id_transacao"].eqNullSafe(repeated["_id"]), "left_semi")
    version_cols = [c for c in raw.columns if c != "timestamp_carga"]
    versions = raw.groupBy(*version_cols).agg(
        F.count(F.lit(1)).alias("_c"),
        F.min("timestamp_carga").alias("_first"),
        F.max("timestamp_carga").alias("_last"),
    )
    per_id = versions.groupBy("id_transacao").agg(
        F.sum("_c").cast("bigint").alias("copias"),
        F.count(F.lit(1)).alias("versoes"),
        F.count_distinct("valor").alias("valores"),
        F.min("_first").alias("primeira_carga"),
        F.max("_last").alias("ultima_carga"),
    )
    return per_id


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows per (load day, days between the event's date and the load's date)."""
    dia_carga = F.to_date("timestamp_carga")
    atraso = F.date_diff(dia_carga, event_date(F.col("datahora"))).cast("int")
    return raw.groupBy(dia_carga.alias("dia_carga"), atraso.alias("atraso_dias")).agg(
        F.count(F.lit(1)).alias("qtd")
    )


def load_quality_by_batch(raw: DataFrame) -> DataFrame:
    """Per load stamp: rows, repeated ids, invalid amounts, invalid taxpayer numbers,
    unknown sending banks and rows more than a day late."""
    cpf = F.col("cpf")
    flags = raw.select(
        "timestamp_carga",
        "id_transacao",
        (F.col("valor").isNull() | (F.col("valor") <= 0)).cast("int").alias("_v"),
        (cpf.isNull() | ~has_cpf_length(cpf) | ~has_cpf_punctuation(cpf)).cast("int").alias("_p"),
        (F.col("banco_origem").isNull() | ~F.col("banco_origem").isin(ACCEPTED_CODES)).cast("int").alias("_b"),
        (F.date_diff(F.to_date("timestamp_carga"), event_date(F.col("datahora"))) > 1).cast("int").alias("_l"),
    )
    per_id = flags.groupBy("timestamp_carga", "id_transacao").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum("_v").alias("_v"),
        F.sum("_p").alias("_p"),
        F.sum("_b").alias("_b"),
        F.sum(F.coalesce(F.col("_l"), F.lit(0))).alias("_l"),
    )
    return per_id.groupBy("timestamp_carga").agg(
        F.sum("_c").cast("bigint").alias("linhas"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("repetidas"),
        F.sum("_v").cast("bigint").alias("valor_invalido"),
        F.sum("_p").cast("bigint").alias("cpf_invalido"),
        F.sum("_b").cast("bigint").alias("banco_desconhecido"),
        F.sum("_l").cast("bigint").alias("atrasadas"),
    )


def _trim_whitespace(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def score_consistency(raw: DataFrame) -> DataFrame:
    """Customers whose non-null, trimmed score texts take more than one value."""
    scored = raw.select("id_cliente", _trim_whitespace(F.col("score_credito")).alias("_s"))
    per_value = scored.groupBy("id_cliente", "_s").agg(F.count(F.lit(1)).alias("_c"))
    per_customer = per_value.groupBy("id_cliente").agg(
        F.sort_array(F.collect_list("_s")).alias("valores"),
        F.sum("_c").cast("bigint").alias("linhas"),
    )
    return per_customer.where(F.size("valores") > 1)


def shared_cpf_customers(raw: DataFrame) -> DataFrame:
    """Well-formed taxpayer numbers used by more than one customer id."""
    per_pair = (
        raw.where(is_well_formed_cpf(F.col("cpf")))
        .groupBy("cpf", "id_cliente")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    per_cpf = per_pair.groupBy("cpf").agg(
        F.count("id_cliente").alias("clientes"), F.sum("_c").cast("bigint").alias("linhas")
    )
    return per_cpf.where(F.col("clientes") > 1)


def customer_activity(valid: DataFrame) -> DataFrame:
    """Per customer over Silver's survivors (deduplicated and validated landed rows,
    which still carry ``datahora``): rows, exact amount, mean amount, first and
    last event time and distinct sending-bank names.  Every aggregate has a
    partial step, so one customer holding a tenth of the rows is reduced in every
    map task before the shuffle."""
    from ledgerflow.functions.banks import bank_name
    from ledgerflow.functions.money import to_cents

    rows = valid.select(
        "id_cliente",
        to_cents(F.col("valor")).alias("valor"),
        event_time(F.col("datahora")).alias("_t"),
        bank_name(F.col("banco_origem")).alias("_bank"),
    )
    return rows.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("qtd"),
        F.sum("valor").alias("valor_total"),
        (F.sum("valor").cast("double") / F.count(F.lit(1))).alias("valor_medio"),
        F.min("_t").alias("primeira"),
        F.max("_t").alias("ultima"),
        F.count_distinct("_bank").alias("bancos_origem"),
    )


def marketing_loan_share_by_job(marketing: DataFrame) -> DataFrame:
    """Per job text as stored (null its own group): rows, 'yes' and 'no' loans, the
    rest, and the share with a loan."""
    loan = F.col("loan")
    agg = marketing.groupBy("job").agg(
        F.count(F.lit(1)).alias("qtd"),
        F.count_if(loan == "yes").alias("com_emprestimo"),
        F.count_if(loan == "no").alias("sem_emprestimo"),
    )
    return agg.select(
        "job",
        "qtd",
        "com_emprestimo",
        "sem_emprestimo",
        (F.col("qtd") - F.col("com_emprestimo") - F.col("sem_emprestimo")).alias("outros"),
        (F.col("com_emprestimo") / F.col("qtd")).cast("double").alias("share"),
    )


def fraud_class_balance(fraud: DataFrame) -> DataFrame:
    """Per label: rows, distinct rows, mean amount and the time span."""
    distinct_rows = fraud.groupBy(*fraud.columns).agg(F.count(F.lit(1)).alias("_c"))
    return distinct_rows.groupBy("Class").agg(
        F.sum("_c").cast("bigint").alias("linhas"),
        F.count(F.lit(1)).alias("distintas"),
        (F.sum(F.col("Amount") * F.col("_c")) / F.sum("_c")).cast("double").alias("valor_medio"),
        F.min("Time").alias("tempo_min"),
        F.max("Time").alias("tempo_max"),
    )

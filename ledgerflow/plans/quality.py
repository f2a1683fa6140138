"""Data-quality checks over any layer, each a Spark job returning violation counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.banks import ACCEPTED_CODES, ACCEPTED_NAMES
from ledgerflow.functions.cpf import contains_cpf_pattern, has_cpf_punctuation


def repeated_keys(df: DataFrame, key: str = "id_transacao") -> DataFrame:
    """One row ``violacoes``: rows minus distinct keys, a null key counting as one value."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("violacoes"))


def non_positive(df: DataFrame, column: str = "valor") -> DataFrame:
    """One row ``violacoes``: values at most 0; nulls are not counted."""
    return df.agg(F.count_if(F.col(column) <= 0).alias("violacoes"))


def cpf_format(df: DataFrame, column: str = "cpf") -> DataFrame:
    """``sem_pontuacao``: non-null values lacking '.' or '-'; ``fora_do_padrao``: non-null
    values nowhere containing the digit pattern."""
    c = F.col(column)
    return df.agg(
        F.count_if(c.isNotNull() & ~has_cpf_punctuation(c)).alias("sem_pontuacao"),
        F.count_if(c.isNotNull() & ~contains_cpf_pattern(c)).alias("fora_do_padrao"),
    )


def outside_list(df: DataFrame, columns: list[str], allowed: list[str]) -> DataFrame:
    """``(coluna, violacoes)``: nulls and values not exactly in ``allowed``."""
    agg = df.agg(
        *[F.count_if(F.col(c).isNull() | ~F.col(c).isin(allowed)).alias(c) for c in columns]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {pairs}) as (coluna, violacoes)")


def tag(df: DataFrame, **values: str) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in values.items()], *df.columns)


def check_unique_ids(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    return tag(repeated_keys(bronze), camada="bronze").unionByName(tag(repeated_keys(silver), camada="silver"))


def check_positive_amounts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    return tag(non_positive(bronze), camada="bronze").unionByName(tag(non_positive(silver), camada="silver"))


def check_cpf_format(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    return tag(cpf_format(bronze), camada="bronze").unionByName(tag(cpf_format(silver), camada="silver"))


def check_accepted_banks(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    return tag(outside_list(bronze, ["banco_origem", "banco_destino"], ACCEPTED_CODES), camada="bronze").unionByName(
        tag(outside_list(silver, ["banco_origem_nome", "banco_destino_nome"], ACCEPTED_NAMES), camada="silver")
    )


def _checks(layer: DataFrame, name: str, with_cpf: bool, bank_cols: list[str], allowed: list[str]) -> DataFrame:
    """All checks of one layer in two passes: one aggregation for the row-level
    checks and one grouping by id for repeated ids."""
    cpf = F.col("cpf")
    row_checks = {
        "valor_positivo": F.count_if(F.col("valor") <= 0),
        "banco_aceito": sum(
            (F.count_if(F.col(c).isNull() | ~F.col(c).isin(allowed)) for c in bank_cols[1:]),
            F.count_if(F.col(bank_cols[0]).isNull() | ~F.col(bank_cols[0]).isin(allowed)),
        ),
    }
    if with_cpf:
        row_checks["cpf_pontuacao"] = F.count_if(cpf.isNotNull() & ~has_cpf_punctuation(cpf))
        row_checks["cpf_padrao"] = F.count_if(cpf.isNotNull() & ~contains_cpf_pattern(cpf))
    counts = layer.agg(*[v.cast("bigint").alias(k) for k, v in row_checks.items()])
    pairs = ", ".join(f"'{k}', `{k}`" for k in row_checks)
    stacked = counts.selectExpr(f"stack({len(row_checks)}, {pairs}) as (verificacao, violacoes)")
    merged = tag(repeated_keys(layer), verificacao="id_unico").unionByName(stacked)
    return merged.select(F.lit(name).alias("camada"), "verificacao", F.col("violacoes").cast("bigint"))


def data_quality_report(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """All checks of all layers in one table (13 rows).  Gold's taxpayer numbers are
    masked, so it has no taxpayer-number checks; its names are checked like Silver's."""
    names = ["banco_origem_nome", "banco_destino_nome"]
    return reduce(
        DataFrame.unionByName,
        [
            _checks(bronze, "bronze", True, ["banco_origem", "banco_destino"], ACCEPTED_CODES),
            _checks(silver, "silver", True, names, ACCEPTED_NAMES),
            _checks(gold, "gold", False, names, ACCEPTED_NAMES),
        ],
    )

"""All figures of the fraud dashboard as one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.plans import reports

#: Reports of the dashboard and the columns that name their rows.
PANELS = {
    reports.report_headline: [],
    reports.daily_counts_by_fraud: ["data_part", "fraude"],
    reports.amount_box_stats: ["banco_origem_nome", "fraude"],
    reports.frauds_by_state: ["estado"],
    reports.top_fraud_banks: ["Banco"],
    reports.transactions_by_hour: ["hora"],
    reports.avg_amount_by_state: ["estado"],
}


def long_form(report: DataFrame, panel: str, keys: list[str]) -> DataFrame:
    """One row per report row and numeric column: ``painel, chave_1, chave_2, medida, valor``."""
    figures = [f.name for f in report.schema.fields if f.name not in keys and isinstance(f.dataType, T.NumericType)]
    texts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    entries = F.array(*[F.struct(F.lit(c).alias("medida"), F.col(c).cast("double").alias("valor")) for c in figures])
    return report.select(F.lit(panel).alias("painel"), texts[0].alias("chave_1"), texts[1].alias("chave_2"), F.inline(entries))


def figures(gold: DataFrame) -> DataFrame:
    """Every panel's figures over ``gold``; none for an empty table."""
    if gold.isEmpty():
        return gold.sparkSession.createDataFrame([], "painel string, chave_1 string, chave_2 string, medida string, valor double")
    return reduce(DataFrame.unionAll, [long_form(report(gold), report.__name__, keys) for report, keys in PANELS.items()])

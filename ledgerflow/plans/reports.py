"""Reports over the Gold layer: the figures and tables behind the dashboard.

Each function takes the Gold DataFrame and returns a small aggregated one; only
aggregated rows ever reach the driver.  Null group keys are dropped where a
report is about a named thing (state, bank, hour, payment type) and kept as
their own group where the null carries meaning (an unlabelled transaction).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import extract_hour, parse_display_date
from ledgerflow.functions.money import percent_text

PAYMENT_TYPES = ["PIX", "Cartão", "TED", "DOC"]
OTHER_PAYMENT_TYPE = "Outro"


def _is_fraud():
    return F.col("fraude") == 1


def report_headline(gold: DataFrame) -> DataFrame:
    """Transactions, frauds (nulls skipped, 0 when all are null), fraud rate over
    labelled rows (null when none) and the rate as percent text."""
    agg = gold.agg(
        F.count(F.lit(1)).alias("total_transacoes"),
        F.coalesce(F.sum("fraude"), F.lit(0)).cast("bigint").alias("total_fraudes"),
        F.sum("fraude").alias("_s"),
        F.count("fraude").alias("_n"),
    )
    rate = F.when(F.col("_n") > 0, F.lit(100.0) * F.col("_s").cast("double") / F.col("_n"))
    return agg.select(
        "total_transacoes",
        "total_fraudes",
        rate.alias("taxa_fraude"),
        percent_text(rate).alias("taxa_fraude_texto"),
    )


def daily_counts_by_fraud(gold: DataFrame) -> DataFrame:
    """Rows per ``(data_part, fraude)``; null day and null label are groups of their own."""
    return gold.groupBy("data_part", "fraude").agg(F.count(F.lit(1)).alias("qtd"))


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency table of a column without nulls, most frequent first, ties by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc())
    )


def frauds_by_state(gold: DataFrame) -> DataFrame:
    """Frauds per non-null state, largest first; states without frauds are absent."""
    return value_counts(gold.where(_is_fraud()), "estado", "qtd_fraudes")


def top_fraud_banks(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sending banks with most frauds as ``(Banco, Fraudes)``; ties by name.

    Sorting then limiting plans a ``TakeOrderedAndProject``: each task keeps its
    own top ``k`` and only those reach the final merge.
    """
    counts = value_counts(gold.where(_is_fraud()), "banco_origem_nome", "Fraudes")
    return counts.limit(k).select(F.col("banco_origem_nome").alias("Banco"), "Fraudes")


def payment_type_counts(gold: DataFrame) -> DataFrame:
    """Payment types as stored (no trimming or case folding), most frequent first."""
    return value_counts(gold, "tipo", "qtd")


def transactions_by_hour(gold: DataFrame) -> DataFrame:
    """Rows per valid hour of ``hora_transacao``; invalid times are left out."""
    return (
        gold.select(extract_hour(F.col("hora_transacao")).alias("hora"))
        .where(F.col("hora").isNotNull())
        .groupBy("hora")
        .agg(F.count(F.lit(1)).alias("qtd_transacoes"))
        .orderBy("hora")
    )


def avg_amount_by_state(gold: DataFrame) -> DataFrame:
    """Mean amount per non-null state: the exact decimal sum divided by the count."""
    return (
        gold.where(F.col("estado").isNotNull())
        .groupBy("estado")
        .agg(F.sum("valor").alias("_s"), F.count("valor").alias("_n"))
        .select("estado", (F.col("_s").cast("double") / F.col("_n")).alias("valor"))
        .orderBy("estado")
    )


def distinct_bank_names(gold: DataFrame) -> DataFrame:
    """Distinct names found in either bank column (one scan, then a distinct)."""
    return (
        gold.select(F.explode(F.array("banco_origem_nome", "banco_destino_nome")).alias("banco_nome"))
        .where(F.col("banco_nome").isNotNull())
        .distinct()
    )


def geo_points(gold: DataFrame) -> DataFrame:
    """Rows carrying both latitude and longitude; empty when either column is absent."""
    if not {"latitude", "longitude"}.issubset(gold.columns):
        return gold.sparkSession.createDataFrame([], "id_transacao string, latitude double, longitude double")
    return gold.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "id_transacao", "latitude", "longitude"
    )


def display_date_roundtrip(gold: DataFrame) -> DataFrame:
    """The day-first display text read back with its pattern, next to ``data_part``."""
    return gold.select(
        "id_transacao",
        "data_transacao",
        "data_part",
        parse_display_date(F.col("data_transacao")).alias("data_lida"),
    )


def daily_bank_volume(gold: DataFrame) -> DataFrame:
    """Per day and sending bank: rows, exact amount, labelled rows and frauds."""
    return gold.groupBy("data_part", "banco_origem_nome").agg(
        F.count(F.lit(1)).alias("qtd"),
        F.sum("valor").alias("valor_total"),
        F.count("fraude").alias("rotuladas"),
        F.count_if(_is_fraud()).alias("fraudes"),
    )


def bank_flow_matrix(gold: DataFrame) -> DataFrame:
    """Rows and exact amount per (sending, receiving) bank pair."""
    return gold.groupBy("banco_origem_nome", "banco_destino_nome").agg(
        F.count(F.lit(1)).alias("qtd"), F.sum("valor").alias("valor_total")
    )


def fraud_by_state_city_rollup(gold: DataFrame) -> DataFrame:
    """Rows and frauds per (state, city), per state and in total, as one table with a
    ``nivel`` column; a rollup plans one partial aggregation for all three levels."""
    agg = gold.rollup("estado", "cidade").agg(
        F.count(F.lit(1)).alias("qtd"),
        F.count_if(_is_fraud()).alias("fraudes"),
        F.grouping_id().alias("_g"),
    )
    nivel = F.when(F.col("_g") == 0, "cidade").when(F.col("_g") == 1, "estado").otherwise("total")
    return agg.select(nivel.alias("nivel"), "estado", "cidade", "qtd", "fraudes")


def gold_date_range_report(gold: DataFrame, inicio: str, fim: str) -> DataFrame:
    """Daily rows, frauds and exact amount for ``inicio <= data_part <= fim``.

    Over a Gold folder partitioned by ``data_part`` the filter prunes partitions,
    so only the days in range are read.
    """
    return (
        gold.where(F.col("data_part").between(F.lit(inicio).cast("date"), F.lit(fim).cast("date")))
        .groupBy("data_part")
        .agg(
            F.count(F.lit(1)).alias("qtd"),
            F.count_if(_is_fraud()).alias("fraudes"),
            F.sum("valor").alias("valor_total"),
        )
    )


@F.pandas_udf(T.StringType())
def _canonical_payment_type(texts: pd.Series) -> pd.Series:
    """NFC, trim, case-fold, then match the canonical spellings.  Runs on the
    distinct written forms only, not per row."""
    import unicodedata

    canon = {unicodedata.normalize("NFC", t).casefold(): t for t in PAYMENT_TYPES}

    def one(t):
        if t is None:
            return None
        key = unicodedata.normalize("NFC", t).strip().casefold()
        return canon.get(key, OTHER_PAYMENT_TYPE)

    return texts.map(one)


def fraud_rate_by_payment_type(gold: DataFrame) -> DataFrame:
    """Fraud rate per normalised payment type.

    The table is first aggregated by the type as written (a map-side partial
    aggregation), then the few distinct written forms are normalised (Unicode
    NFC, trimmed, case-insensitive; unknown texts become 'Outro') and the partial
    counts are summed per normalised type.  Python therefore sees only distinct
    spellings, never the rows.
    """
    by_written = gold.groupBy("tipo").agg(
        F.count(F.lit(1)).alias("qtd"),
        F.count("fraude").alias("rotuladas"),
        F.count_if(_is_fraud()).alias("fraudes"),
    )
    normalised = by_written.withColumn("tipo", _canonical_payment_type(F.col("tipo")))
    out = normalised.groupBy("tipo").agg(
        F.sum("qtd").cast("bigint").alias("qtd"),
        F.sum("rotuladas").cast("bigint").alias("rotuladas"),
        F.sum("fraudes").cast("bigint").alias("fraudes"),
    )
    return out.withColumn(
        "taxa",
        F.when(F.col("rotuladas") > 0, F.lit(100.0) * F.col("fraudes") / F.col("rotuladas")),
    )


BOX_KEYS = ["banco_origem_nome", "fraude"]
QUARTILES = {"q1": 0.25, "mediana": 0.5, "q3": 0.75}
#: Width of the ranges that amounts are counted in; one holds at most 10,000 different cents.
AMOUNT_RANGE = 100.0


def _amounts(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("valor").isNotNull()).select(*BOX_KEYS, F.col("valor").cast("double").alias("v"))


def _match(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, null equal to null; ``right`` adds its other columns."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(right, same).drop(*[f"_{k}" for k in keys])


def amount_box_stats(gold: DataFrame) -> DataFrame:
    """Box-plot statistics of amounts per (sending bank, fraud label), with exact quartiles
    that interpolate at ``p(n-1)``."""
    values = _amounts(gold).groupBy(*BOX_KEYS, "v").agg(F.count("*").alias("w"))
    return _whiskers(values, _exact_quartiles(values))


def _exact_quartiles(values: DataFrame) -> DataFrame:
    """Quartiles per group of amounts ``v`` that occur ``w`` times.

    Groups are few and large, so no task gets a whole one.  Counts per range of amounts tell
    which ranges hold the ranks next to a quartile, and only amounts in those are ranked.
    """
    ranged = values.withColumn("range", F.floor(F.col("v") / AMOUNT_RANGE))
    group = Window.partitionBy(*BOX_KEYS)
    ranges = ranged.groupBy(*BOX_KEYS, "range").agg(F.sum("w").alias("size"))
    ranges = ranges.withColumns(
        {"n": F.sum("size").over(group), "before": F.sum("size").over(group.orderBy("range")) - F.col("size")}
    )
    position = {name: F.lit(p) * (F.col("n") - 1) for name, p in QUARTILES.items()}
    holds = F.lit(False)
    for at in position.values():
        holds |= (F.col("before") <= F.ceil(at)) & (F.col("before") + F.col("size") > F.floor(at))
    ranked = _match(ranged, ranges.where(holds).drop("size"), [*BOX_KEYS, "range"])
    in_range = Window.partitionBy(*BOX_KEYS, "range").orderBy("v")
    ranked = ranked.withColumn("stop", F.col("before") + F.sum("w").over(in_range))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("stop")) & (rank >= F.col("stop") - F.col("w")), F.col("v")))

    ends = [
        value_at(side(at)).alias(f"{name}_{side.__name__}") for name, at in position.items() for side in (F.floor, F.ceil)
    ]
    found = ranked.groupBy(*BOX_KEYS, "n").agg(*ends)
    between = []
    for name, at in position.items():
        low, high, part = F.col(f"{name}_floor"), F.col(f"{name}_ceil"), at - F.floor(at)
        between.append(((1 - part) * low + part * high).alias(name))
    return found.select(*BOX_KEYS, "n", *between)


def _whiskers(values: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier counts of amounts ``v`` with weights ``w``, in one pass that
    carries each group's quartiles along."""
    v, reach = F.col("v"), 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("q1") - reach, F.col("q3") + reach
    return _match(values, quartiles, BOX_KEYS).groupBy(*BOX_KEYS, "n", *QUARTILES).agg(
        F.min(F.when(v >= low, v)).alias("bigode_inferior"),
        F.max(F.when(v <= high, v)).alias("bigode_superior"),
        F.sum(F.when((v < low) | (v > high), F.col("w")).otherwise(0)).cast("bigint").alias("outliers"),
    )


def amount_box_stats_approx(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``amount_box_stats`` with quartiles from ``percentile_approx``: each is a
    value of its group whose rank is within ``n/accuracy`` of the exact position.
    Whiskers and outliers follow from the reported quartiles exactly."""
    rows = _amounts(gold)
    found = rows.groupBy(*BOX_KEYS).agg(
        F.count("*").alias("n"), F.percentile_approx("v", list(QUARTILES.values()), accuracy).alias("q")
    )
    quartiles = found.select(*BOX_KEYS, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(QUARTILES)])
    return _whiskers(rows.withColumn("w", F.lit(1)), quartiles)


def amount_deciles_by_state_approx(gold: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles 1..9 of the amount per non-null state from ``percentile_approx``."""
    probs = [d / 10 for d in range(1, 10)]
    per_state = (
        gold.where(F.col("estado").isNotNull() & F.col("valor").isNotNull())
        .groupBy("estado")
        .agg(F.percentile_approx(F.col("valor").cast("double"), probs, accuracy).alias("_d"))
    )
    return per_state.select("estado", F.posexplode("_d").alias("_i", "valor")).select(
        "estado", (F.col("_i") + 1).cast("int").alias("decil"), "valor"
    )


def municipality_weights_by_state(entries: DataFrame) -> DataFrame:
    """Entries per state and their share of all entries (the location draw's weights)."""
    per_state = entries.groupBy("estado").agg(F.count(F.lit(1)).alias("municipios"))
    # One row per state: the total over this small aggregate is cheap.
    total = F.sum("municipios").over(Window.partitionBy(F.lit(1)))
    return per_state.select("estado", "municipios", (F.col("municipios") / total).cast("double").alias("peso"))


def _rate_table(grouped) -> DataFrame:
    agg = grouped.agg(
        F.count(F.lit(1)).alias("qtd"),
        F.count("fraude").alias("rotuladas"),
        F.count_if(_is_fraud()).alias("fraudes"),
    )
    return agg.withColumn(
        "taxa", F.when(F.col("rotuladas") > 0, F.lit(100.0) * F.col("fraudes") / F.col("rotuladas"))
    )


def fraud_rate_by_hour(gold: DataFrame) -> DataFrame:
    """Rows, labelled rows, frauds and fraud rate per valid hour of day, by hour."""
    hours = gold.select(extract_hour(F.col("hora_transacao")).alias("hora"), "fraude").where(F.col("hora").isNotNull())
    return _rate_table(hours.groupBy("hora")).orderBy("hora")


# Age bands of the customer at the transaction: inclusive bounds.
AGE_BANDS = [("18-25", 18, 25), ("26-35", 26, 35), ("36-45", 36, 45), ("46-60", 46, 60), ("61+", 61, 120)]
INVALID_AGE = "invalida"


def fraud_rate_by_age_band(gold: DataFrame) -> DataFrame:
    """Rows, labelled rows, frauds and fraud rate per age band; ages that are null,
    under 18 or over 120 form the band 'invalida'."""
    band = F.lit(INVALID_AGE)
    for name, low, high in reversed(AGE_BANDS):
        band = F.when(F.col("idade").between(low, high), F.lit(name)).otherwise(band)
    return _rate_table(gold.select(band.alias("faixa_etaria"), "fraude").groupBy("faixa_etaria"))

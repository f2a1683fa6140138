"""What was known about a customer before: features from earlier transactions, and the versions of
the customer's profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import event_time
from ledgerflow.functions.money import to_cents

HOUR, DAY, WEEK = 3600, 86_400, 604_800
#: The rows of a customer with more than this are spread over many tasks.
ROWS_TOGETHER = 200_000
PROFILE = ["genero", "idade", "escolaridade", "profissao", "score_credito"]


def _totals_before(seconds: DataFrame) -> DataFrame:
    """For every (``id_cliente``, ``segundo``) with its transactions' ``qtd`` and ``soma``: a struct of the
    customer's totals before that second (``b0``), and before the hour, day and week up to it
    (``b3600`` and so on).

    Each second puts four marks on the customer's time line, and running totals are read off at
    the marks.  They are summed within hours, and small summaries of one row per hour hand on what
    came before, so a heavy customer is spread over many tasks."""
    back = F.explode(F.array(*[F.lit(b) for b in (0, HOUR, DAY, WEEK)]))
    marks = seconds.select("*", back.alias("atras")).withColumn("marca", F.col("segundo") - F.col("atras"))
    real = F.col("atras") == 0
    marks = marks.select(
        "id_cliente", "segundo", "atras", "marca", F.floor(F.col("marca") / HOUR).alias("hora"),
        F.when(real, F.col("qtd")).alias("qtd"), F.when(real, F.col("soma")).alias("soma"), F.when(real, F.col("marca")).alias("ultimo"),
    )
    parts = {"qtd": F.sum, "soma": F.sum, "ultimo": F.max}
    earlier = Window.partitionBy("id_cliente", "hora").orderBy("marca").rangeBetween(Window.unboundedPreceding, -1)
    hours = marks.groupBy("id_cliente", "hora").agg(*[f(c).alias(c) for c, f in parts.items()])
    before = Window.partitionBy("id_cliente").orderBy("hora").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = hours.select("id_cliente", "hora", *[f(c).over(before).alias(f"_{c}") for c, f in parts.items()])
    placed = marks.select("id_cliente", "hora", "segundo", "atras", *[f(c).over(earlier).alias(c) for c, f in parts.items()])
    total = lambda c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"_{c}"), F.lit(0))
    read = F.struct(total("qtd").alias("qtd"), total("soma").alias("soma"), F.greatest("ultimo", "_ultimo").alias("ultimo"))
    at = lambda b: F.max(F.when(F.col("atras") == b, read)).alias(f"b{b}")
    return placed.join(handed_on, ["id_cliente", "hora"]).groupBy("id_cliente", "segundo").agg(*map(at, (0, HOUR, DAY, WEEK)))


def _first_uses(known: DataFrame) -> DataFrame:
    """The second in which each customer first paid each bank, for every hour in which they did."""
    hours = known.groupBy("id_cliente", "banco_destino", "hora").agg(F.min("segundo").alias("primeiro"))
    return hours.withColumn("primeiro", F.min("primeiro").over(Window.partitionBy("id_cliente", "banco_destino")))


def _described(rows: DataFrame, before: dict[int, Column], first: Column) -> DataFrame:
    """The features of ``rows``, from the totals ``qtd, soma, ultimo`` before a row's second and before the
    hour, day and week up to it, and the second in which the customer first paid the bank."""
    within = lambda part, back: before[0][part] - before[back][part]
    mean = within("soma", WEEK).cast("double") / F.nullif(within("qtd", WEEK), F.lit(0))
    return rows.select(
        "id_transacao",
        (F.col("segundo") - before[0]["ultimo"]).alias("segundos_anterior"),
        within("qtd", HOUR).alias("qtd_1h"),
        within("qtd", DAY).alias("qtd_24h"),
        within("soma", DAY).cast("decimal(22,2)").alias("soma_24h"),
        within("qtd", WEEK).alias("qtd_7d"),
        (F.col("valor").cast("double") / F.nullif(mean, F.lit(0.0))).alias("razao_7d"),
        (F.col("segundo") == first).alias("banco_novo"),
    )


def _describe_together(rows: DataFrame) -> DataFrame:
    """Features where each customer's rows fit one task: they move once, to be put in order."""
    time = Window.partitionBy("id_cliente").orderBy("segundo")

    def totals(back: int) -> Column:
        until = time.rangeBetween(Window.unboundedPreceding, -back - 1)
        soma = F.coalesce(F.sum("valor").over(until), F.lit(0))
        return F.struct(F.count(F.lit(1)).over(until).alias("qtd"), soma.alias("soma"), F.max("segundo").over(until).alias("ultimo"))

    placed = rows.select("*", *[totals(b).alias(f"b{b}") for b in (0, HOUR, DAY, WEEK)])
    placed = placed.withColumn("primeiro", F.min("segundo").over(Window.partitionBy("id_cliente", "banco_destino")))
    return _described(placed, {b: F.col(f"b{b}") for b in (0, HOUR, DAY, WEEK)}, F.col("primeiro"))


def _describe_spread(rows: DataFrame) -> DataFrame:
    """The same for customers with very many rows, spread by the hour."""
    known = rows.withColumn("hora", F.floor(F.col("segundo") / HOUR))
    seconds = known.groupBy("id_cliente", "segundo").agg(F.count(F.lit(1)).alias("qtd"), F.sum("valor").alias("soma"))
    first = _first_uses(known).select(F.col("id_cliente").alias("_c"), F.col("banco_destino").alias("_b"), F.col("hora").alias("_h"), "primeiro")
    same = (F.col("id_cliente") == F.col("_c")) & F.col("banco_destino").eqNullSafe(F.col("_b")) & (F.col("hora") == F.col("_h"))
    joined = known.join(_totals_before(seconds), ["id_cliente", "segundo"], "left").join(first, same, "left")
    return _described(joined, {b: F.col(f"b{b}") for b in (0, HOUR, DAY, WEEK)}, F.col("primeiro"))


def history_features(valid: DataFrame, rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """Every clean transaction described by the same customer's earlier ones, not those of the same
    second: ``segundos_anterior`` since the latest; how many came at most an hour, a day and a
    week before (``qtd_1h``, ``qtd_24h``, ``qtd_7d``); ``soma_24h``, the day's exact amount;
    ``razao_7d``, the amount over the week's mean (null if there is none or it is 0); and
    ``banco_novo``, whether the customer never paid this bank before (a missing bank is one, too).

    ``valid`` holds clean transactions as landed, each id once.  Without a readable event time a
    transaction has only nulls and is in no history."""
    second = F.unix_seconds(event_time(F.col("datahora")))
    rows = valid.select("id_transacao", "id_cliente", "banco_destino", to_cents(F.col("valor")).alias("valor"), second.alias("segundo"))
    placeable = F.col("segundo").isNotNull() & F.col("id_cliente").isNotNull()
    known = rows.where(placeable).withColumn("_hash", F.xxhash64("id_cliente"))
    busy = F.broadcast(known.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_together).select("_hash"))
    together = _describe_together(known.join(busy, "_hash", "left_anti").drop("_hash"))
    spread = _describe_spread(known.join(busy, "_hash", "left_semi").drop("_hash"))
    unplaced = rows.where(~placeable).select("id_transacao")
    return together.unionByName(spread).unionByName(unplaced, allowMissingColumns=True)


def extend_profiles(history: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The history of customer profiles, continued by newly landed ``rows`` of one or more loads.

    One row per version of a profile: ``id_cliente, versao``, the five values, ``valido_de`` (the load
    that started it) and ``valido_ate`` (the one that ended it, null for the latest).  Within a
    load each value comes from the customer's latest row that has it; where none has, the value
    before stays.  A load that changes nothing starts no version, so the latest load may be
    applied again.  Loads older than the latest one applied must not follow it."""
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("datahora", "id_transacao", c)))[c].alias(c)
    states = rows.groupBy("id_cliente", F.col("timestamp_carga").alias("valido_de")).agg(*map(latest, PROFILE))
    states = states.withColumn("versao", F.lit(None).cast("bigint"))
    if history is not None:
        states = states.unionByName(history.where(F.col("valido_ate").isNull()).drop("valido_ate"))
    # The version still open comes first, also when its own load is applied again.
    order = Window.partitionBy("id_cliente").orderBy("valido_de", F.col("versao").isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = states.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in PROFILE})
    profile = F.struct(*PROFILE)
    started = filled.withColumn("_before", F.lag(profile).over(order)).where(~profile.eqNullSafe(F.col("_before")))
    number = F.coalesce(F.first("versao").over(so_far), F.lit(1)) + F.row_number().over(order) - 1
    versions = started.select("id_cliente", number.cast("bigint").alias("versao"), *PROFILE, "valido_de", F.lead("valido_de").over(order).alias("valido_ate"))
    return versions if history is None else history.where(F.col("valido_ate").isNotNull()).unionByName(versions)

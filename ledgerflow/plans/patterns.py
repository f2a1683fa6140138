"""Combinations of traits with more fraud than usual."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAITS = ["genero", "escolaridade", "tipo", "clima", "banco_origem_nome", "banco_destino_nome", "estado"]
LONGEST = 3


def fraud_patterns(gold: DataFrame, support: float = 1.0) -> DataFrame:
    """Patterns of one to three trait values that cover at least ``support`` percent of the labelled rows
    and whose fraud rate exceeds the overall one: the traits (null unless set), ``rotuladas``,
    ``fraudes`` and ``razao``, the pattern's rate over the overall one.

    Rows are first counted by all traits together.  Only these counts, whose number depends on the
    values and not on the rows, are spread over the 63 sets of traits."""
    counts = [F.sum("rotuladas").alias("rotuladas"), F.sum("fraudes").alias("fraudes")]
    labelled = gold.where(F.col("fraude").isNotNull())
    cells = labelled.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("rotuladas"), F.count_if(F.col("fraude") == 1).alias("fraudes"))
    overall = cells.agg(F.sum("rotuladas").alias("todas"), F.sum("fraudes").alias("todas_fraudes"))
    sets = [[F.col(c) for c in chosen] for size in range(1, LONGEST + 1) for chosen in combinations(TRAITS, size)]
    # A set trait that is null is no value; one that is left out is null as well.
    unset = sum((F.grouping(c) for c in TRAITS), F.lit(0)).alias("_livres")
    found = cells.groupingSets(sets, *TRAITS).agg(*counts, unset)
    values = sum((F.col(c).isNotNull().cast("int") for c in TRAITS), F.lit(0))
    found = found.where(values + F.col("_livres") == len(TRAITS)).crossJoin(F.broadcast(overall))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    found = found.where((F.col("rotuladas") * 100 >= F.col("todas") * support) & (exact("fraudes", "todas") > exact("todas_fraudes", "rotuladas")))
    rate = (F.col("fraudes") / F.col("rotuladas")) / (F.col("todas_fraudes") / F.col("todas"))
    return found.select(*TRAITS, "rotuladas", "fraudes", rate.alias("razao"))

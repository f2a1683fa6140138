"""Corrections after the daily run: fraud flags told later, and rejected transactions that can be saved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.money import to_cents
from ledgerflow.operators.dedup import first_per_key
from ledgerflow.plans.layers import is_valid
from ledgerflow.sources.store import LayerStore

#: Eleven ASCII digits with nothing but spaces, dots and dashes around them.
REPAIRABLE_CPF = r"^[ .\-]*([0-9][ .\-]*){11}\z"
COPY, REPAIRED = "copia", "cpf"


def apply_fraud_notices(store: LayerStore, notices: DataFrame) -> bool:
    """Set ``fraude`` in the stored Gold layer by ``notices`` (``id_transacao``, ``fraude``, ``recebido_em``) and
    say whether that changed anything.

    The notice received last counts; of those received at once, the one that says fraud.  Notices on
    unknown or null ids have no effect.  Gold is swapped as a whole, and only if a flag changes,
    so applying the same notices again writes nothing."""
    gold = store.read("gold", schemas.GOLD)
    last = notices.groupBy("id_transacao").agg(F.max(F.struct("recebido_em", "fraude"))["fraude"].alias("_nova"))
    # Only ids and flags meet here; whole rows move once it is known which of them change.
    changes = gold.select("id_transacao", "fraude").join(last, "id_transacao").where(~F.col("fraude").eqNullSafe(F.col("_nova")))
    changes = changes.select("id_transacao", "_nova", F.lit(True).alias("_muda")).checkpoint()
    if changes.isEmpty():
        return False
    flag = F.when(F.col("_muda"), F.col("_nova")).otherwise(F.col("fraude")).cast("bigint")
    corrected = gold.join(changes, "id_transacao", "left").withColumn("fraude", flag)
    store.write(corrected.select(*gold.columns), "gold", partition_by=["data_part"])
    return True


def recover_rejected(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Transactions of ``rejected`` (``id_transacao, motivo``) that a landed row can stand for: ``id_transacao,
    motivo, origem, id_cliente, cpf, valor, timestamp_carga``.

    A valid row is taken as it is (``origem`` 'copia').  Without one, a row with a positive amount whose
    taxpayer number only lacks its punctuation is taken with that put right ('cpf').  Of several
    rows the first in the order of the daily run's dedup is taken."""
    landed = raw.join(rejected, "id_transacao")
    repairable = (F.col("valor") > 0) & F.col("cpf").rlike(REPAIRABLE_CPF)
    kind = F.when(is_valid(), 0).when(repairable, 1)
    ranked = landed.select("id_transacao", kind.alias("_tipo"), *[c for c in landed.columns if c != "id_transacao"])
    best = first_per_key(ranked.where(F.col("_tipo").isNotNull()), ["id_transacao"])
    digits, copied = F.regexp_replace("cpf", "[^0-9]", ""), F.col("_tipo") == 0
    dotted = F.regexp_replace(digits, "^(...)(...)(...)(..)$", "$1.$2.$3-$4")
    return best.select(
        "id_transacao", "motivo", F.when(copied, COPY).otherwise(REPAIRED).alias("origem"), "id_cliente",
        F.when(copied, F.col("cpf")).otherwise(dotted).alias("cpf"), to_cents(F.col("valor")).alias("valor"), "timestamp_carga",
    )

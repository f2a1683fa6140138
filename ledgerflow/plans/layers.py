"""Bronze, Silver and Gold as DataFrame transformations.

Storage is separate (``ledgerflow.plans.medallion``); these functions only
declare the plans, so they compose and can be tested without files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.functions.banks import bank_name
from ledgerflow.functions.cpf import has_cpf_length, has_cpf_punctuation, mask_cpf
from ledgerflow.functions.dates import display_date, midnight, parse_iso_date
from ledgerflow.functions.money import to_cents
from ledgerflow.operators.dedup import first_per_key, first_per_key_in_place
from ledgerflow.operators.location import assign_location
from ledgerflow.operators.numbering import global_row_number
from ledgerflow.operators.positional import number_side, number_values

#: Up to so many labels other than the usual one go to every task, so that labelled rows stay where they are.
SENT_LABELS = 1_000_000

# --- Bronze ---------------------------------------------------------------


def build_bronze(raw: DataFrame) -> DataFrame:
    """Landed rows, typed: amounts as exact cents, the transaction day as a date
    (null when not a real ``yyyy-MM-dd`` date).  Repeats stay; nothing is trimmed,
    padded or corrected."""
    return raw.select(
        *[
            to_cents(F.col(c)).alias(c)
            if c == "valor"
            else parse_iso_date(F.col(c)).alias(c)
            if c == "data_transacao"
            else F.col(c)
            for c in schemas.RAW_COLUMNS
        ]
    )


# --- Dedup and validation --------------------------------------------------


def dedup_transactions(raw: DataFrame) -> DataFrame:
    """One row per ``id_transacao``: the first by the other columns in table order,
    ascending, nulls last.  Runs before validation, so an invalid copy may win."""
    return first_per_key(raw, ["id_transacao"])


def dedup_stored(raw: DataFrame) -> DataFrame:
    """As ``dedup_transactions``, for landed files: only rows whose id may be repeated move."""
    return first_per_key_in_place(raw, ["id_transacao"])


def rejection_reason() -> Column:
    """The first rule a deduplicated row fails, or null when it passes:
    'valor' (null or not above 0), 'cpf_tamanho' (null or not 14 characters),
    'cpf_pontuacao' (lacks '.' or '-')."""
    valor, cpf = F.col("valor"), F.col("cpf")
    return (
        F.when(valor.isNull() | ~(valor > 0), F.lit("valor"))
        .when(cpf.isNull() | ~has_cpf_length(cpf), F.lit("cpf_tamanho"))
        .when(~has_cpf_punctuation(cpf), F.lit("cpf_pontuacao"))
    )


def is_valid() -> Column:
    cpf = F.col("cpf")
    return (F.col("valor") > 0) & has_cpf_length(cpf) & has_cpf_punctuation(cpf)


def quarantine(deduped: DataFrame) -> DataFrame:
    """``(id_transacao, motivo)`` for every deduplicated row that Silver rejects."""
    return deduped.select("id_transacao", rejection_reason().alias("motivo")).where(F.col("motivo").isNotNull())


# --- Silver ----------------------------------------------------------------

FRAUD_ORDER = schemas.FRAUD_COLUMNS
MARKETING_ORDER = ["job"] + [c for c in schemas.MARKETING_COLUMNS if c != "job"]


def typed_survivors(valid: DataFrame) -> DataFrame:
    """Valid rows with exact amounts, the day at midnight and both bank names;
    bank codes and ``datahora`` are dropped."""
    return valid.select(
        "id_transacao",
        "id_cliente",
        "cpf",
        "genero",
        "idade",
        to_cents(F.col("valor")).alias("valor"),
        "tipo",
        midnight(F.col("data_transacao")).alias("data_transacao"),
        "hora_transacao",
        "score_credito",
        "clima",
        "escolaridade",
        "profissao",
        "timestamp_carga",
        "latitude",
        "longitude",
        bank_name(F.col("banco_origem")).alias("banco_origem_nome"),
        bank_name(F.col("banco_destino")).alias("banco_destino_nome"),
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    """Deduplicated landed rows that pass validation, with their landed columns."""
    return dedup_transactions(raw).where(is_valid())


def survivors(raw: DataFrame) -> DataFrame:
    """Deduplicated, validated and typed transactions, before enrichment."""
    return typed_survivors(valid_rows(raw))


def number_fraud_side(fraud: DataFrame, **numbering) -> DataFrame:
    """Card-fraud rows numbered by Time, V1..V28, Amount, Class; keeps ``fraude``."""
    return number_values(fraud, FRAUD_ORDER, "Class", "fraude", **numbering)


def number_marketing_side(marketing: DataFrame, **numbering) -> DataFrame:
    """Marketing rows numbered by job then the other columns, nulls first; keeps ``emprestimo``."""
    return number_side(marketing, MARKETING_ORDER, {"loan": "emprestimo"}, **numbering)


def enrich(
    typed: DataFrame,
    entries: DataFrame,
    fraud: DataFrame | None = None,
    marketing: DataFrame | None = None,
    survivors_total: int | None = None,
    **numbering,
) -> DataFrame:
    """Location, fraud label and loan flag for typed survivors; a missing side gives a
    typed null column."""
    labelled = attach_labels(
        typed,
        None if fraud is None else number_fraud_side(fraud, **numbering),
        None if marketing is None else number_marketing_side(marketing, **numbering),
        total=survivors_total,
        **numbering,
    )
    return assign_location(labelled, entries)


def attach_labels(
    rows: DataFrame,
    fraud_side: DataFrame | None,
    loan_side: DataFrame | None,
    after: int = 0,
    total: int | None = None,
    **numbering,
) -> DataFrame:
    """``rows`` with ``fraude`` and ``emprestimo`` from the numbered side rows of the same
    position, null past a side's end.  Rows are numbered by ``id_transacao`` from
    ``after + 1``; each id must occur once.

    Only ids are sorted and numbered.  Rows up to the id at a side's end take its most frequent value where
    they are, and just the ids of the other values are sent to them.  If these are too many, the rows up to
    the last side's end move to their labels; later ones get nulls and never move.
    """
    types = {"fraude": T.LongType(), "emprestimo": T.StringType()}
    sides, ends, usual = {}, {}, {}
    for name, side in zip(types, (fraud_side, loan_side)):
        if side is not None:
            end, value = side.agg(F.max("row_num"), F.mode(name, deterministic=True)).first()
            if (end or 0) > after:
                sides[name], ends[name], usual[name] = side, end, F.lit(value).cast(types[name])
    if sides:
        ids = global_row_number(rows.select("id_transacao"), ["id_transacao"], tie_break=False, total=total, **numbering)
        ids = ids.select(F.col("id_transacao").alias("_id"), (F.col("row_num") + after).alias("row_num"))
        last = ids.agg(*[F.max(F.when(F.col("row_num") <= end, F.col("_id"))).alias(name) for name, end in ends.items()]).first()
        # A null id is the first one.
        early = {c: F.coalesce(F.col("id_transacao") <= F.lit(last[c]).cast("string"), F.col("id_transacao").isNull()) for c in sides}
        # In a struct, a label that is null differs from none.
        others = [
            side.where((F.col("row_num") > after) & ~F.col(c).eqNullSafe(usual[c])).select("row_num", F.struct(c).alias(f"_{c}"))
            for c, side in sides.items()
        ]
        other = others[0] if len(others) == 1 else others[0].join(others[1], "row_num", "full")
        few = sum(o.count() for o in others) <= SENT_LABELS
        labelled = ids.join(F.broadcast(other) if few else other, "row_num").drop("row_num")
        any_side = early[max(ends, key=ends.get)]
        first = rows.where(any_side)
        first = first.join(F.broadcast(labelled) if few else labelled, first["id_transacao"].eqNullSafe(labelled["_id"]), "left")
        first = first.withColumns(
            {c: F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.{c}")).when(early[c], usual[c]) for c in sides}
        ).drop("_id", *[f"_{c}" for c in sides])
        rows = first.unionByName(rows.where(~any_side), allowMissingColumns=True)
    return rows.withColumns({c: (F.col(c) if c in rows.columns else F.lit(None)).cast(t) for c, t in types.items()})


def build_silver(
    raw: DataFrame,
    entries: DataFrame,
    fraud: DataFrame | None = None,
    marketing: DataFrame | None = None,
    **numbering,
) -> DataFrame:
    """Deduplicate, validate and enrich landed transactions into Silver rows."""
    return enrich(survivors(raw), entries, fraud, marketing, **numbering).select(*schemas.SILVER_COLUMNS)


# --- Gold ------------------------------------------------------------------


def reorder_columns(df: DataFrame, preferred: list[str]) -> DataFrame:
    """Existing preferred columns first, in that order, then the rest in their order."""
    first = [c for c in preferred if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def build_gold(silver: DataFrame) -> DataFrame:
    """Mask taxpayer numbers (once), derive ``data_part`` from the Silver timestamp,
    render ``data_transacao`` as ``dd/MM/yyyy`` and lay the columns out with the
    preferred ones first and ``data_part`` last.  Unknown columns pass through."""
    staged = silver.withColumns(
        {
            "cpf": mask_cpf(F.col("cpf")),
            "data_part": F.to_date(F.col("data_transacao")),
            "data_transacao": display_date(F.col("data_transacao")),
        }
    )
    laid_out = reorder_columns(staged, schemas.GOLD_PREFERRED)
    return laid_out.select(*[c for c in laid_out.columns if c != "data_part"], "data_part")

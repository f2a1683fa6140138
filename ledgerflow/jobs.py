"""Named jobs: each takes a session and the folder holding the landed tables,
runs one step of the daily batch or one report, and returns its result as a
DataFrame.  Jobs that store layers write them under the session's shared
checkpoint folder (``spark.checkpoint.dir``).

Reports read the stored Gold layer.  It is built once per set of inputs: the
folder's name carries a fingerprint of the input files, so changed inputs get
new layers and unchanged inputs reuse the stored ones, as a dashboard reading
the day's Gold would.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.plans import layers, reports
from ledgerflow.plans.medallion import DailyRun, Sources
from ledgerflow.session import use_utc, work_root
from ledgerflow.sources import fs
from ledgerflow.sources.municipalities import load_municipalities as read_municipalities
from ledgerflow.sources.store import LayerStore
from ledgerflow.sources.tables import read_table, read_transactions

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2026-12-02"
# Part of the stored layers' folder name: changing how layers are built gives new folders.
LAYOUT_VERSION = 3
PIPELINE_TABLES = ["transacoes", "municipios", "fraude_cartao", "marketing_bancario", "contador_incrementos"]


# -- shared plumbing -----------------------------------------------------------


def _root(spark: SparkSession) -> str:
    use_utc(spark)
    return work_root(spark) + "/ledgerflow"


def fresh_store(spark: SparkSession, name: str) -> LayerStore:
    """A new, empty store for one job run."""
    return LayerStore(spark, f"{_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}")


def lasting_store(spark: SparkSession, name: str, data_dir: str) -> LayerStore:
    """The store that every run of a job on this folder shares: each run replaces the tables
    that the one before it left."""
    folder = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return LayerStore(spark, f"{_root(spark)}/tables/{name}-{folder}")


def input_store(spark: SparkSession, data_dir: str) -> LayerStore:
    """The store of layers built from this exact set of input files."""
    paths = [f"{data_dir.rstrip('/')}/{t}.parquet" for t in PIPELINE_TABLES]
    return LayerStore(spark, f"{_root(spark)}/layers/{fs.fingerprint(spark, paths)}-v{LAYOUT_VERSION}")


def stored_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold built from the tables in ``data_dir``, read from storage (built on first use)."""
    store = input_store(spark, data_dir)
    if not store.has("gold"):
        DailyRun(spark, Sources.in_folder(data_dir), store, as_of=DEFAULT_AS_OF, run_id="layers").run()
    return store.read("gold", schemas.GOLD)


def stored_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id with its rejection reason (``motivo``, null when
    valid), as stored by the daily build."""
    store = input_store(spark, data_dir)
    if not store.has("dedup"):
        DailyRun(spark, Sources.in_folder(data_dir), store, as_of=DEFAULT_AS_OF, run_id="layers").run()
    return store.read("dedup")


def stored_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated landed rows that pass validation (Silver's survivors)."""
    return stored_dedup(spark, data_dir).where(F.col("motivo").isNull()).drop("motivo")


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    store = input_store(spark, data_dir)
    if not store.has("silver"):
        stored_gold(spark, data_dir)
    return store.read("silver", schemas.SILVER)


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_municipalities(spark, f"{data_dir.rstrip('/')}/municipios.parquet")


def fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraude_cartao", schemas.FRAUD_CSV)


def marketing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_bancario", schemas.MARKETING_CSV)


# -- layers ----------------------------------------------------------------------


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return layers.dedup_transactions(read_transactions(spark, data_dir))


def quarantine_invalid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows, stored apart from Silver, read back."""
    store = input_store(spark, data_dir)
    if not store.has("quarentena"):
        stored_gold(spark, data_dir)
    return store.read("quarentena")


def build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the landed rows and store them partitioned by day, replacing the table."""
    store = lasting_store(spark, "diario", data_dir)
    bronze = layers.build_bronze(read_transactions(spark, data_dir))
    store.write_scanned(bronze, "bronze", ["data_transacao"])
    return store.read("bronze", schemas.BRONZE)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_silver(spark, data_dir)


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_gold(spark, data_dir)


# -- reports over Gold ----------------------------------------------------------


def report_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_headline(stored_gold(spark, data_dir))


def daily_counts_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_counts_by_fraud(stored_gold(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_box_stats(stored_gold(spark, data_dir))


def amount_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_box_stats_approx(stored_gold(spark, data_dir))


def amount_deciles_by_state_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.amount_deciles_by_state_approx(stored_gold(spark, data_dir))


def frauds_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frauds_by_state(stored_gold(spark, data_dir))


def transactions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transactions_by_hour(stored_gold(spark, data_dir))


def avg_amount_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_amount_by_state(stored_gold(spark, data_dir))


def distinct_bank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_bank_names(stored_gold(spark, data_dir))


def top_fraud_banks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_fraud_banks(stored_gold(spark, data_dir), k)


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_counts(stored_gold(spark, data_dir))


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.geo_points(stored_gold(spark, data_dir))


def display_date_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.display_date_roundtrip(stored_gold(spark, data_dir))


def daily_bank_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_bank_volume(stored_gold(spark, data_dir))


def bank_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bank_flow_matrix(stored_gold(spark, data_dir))


def fraud_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_rate_by_payment_type(stored_gold(spark, data_dir))


def fraud_by_state_city_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_by_state_city_rollup(stored_gold(spark, data_dir))


def gold_date_range_report(
    spark: SparkSession, data_dir: str, inicio: str = "2026-11-10", fim: str = "2026-11-16"
) -> DataFrame:
    return reports.gold_date_range_report(stored_gold(spark, data_dir), inicio, fim)


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_rate_by_hour(stored_gold(spark, data_dir))


def fraud_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_rate_by_age_band(stored_gold(spark, data_dir))


def municipality_weights_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.municipality_weights_by_state(entries(spark, data_dir))



def dashboard_from_gold_folder(spark: SparkSession, data_dir: str, gold_path: str | None = None) -> DataFrame:
    """Every figure of the fraud dashboard from the Gold layer stored at ``gold_path`` (one file, a
    flat folder or a day-partitioned one), by default the one built from ``data_dir``."""
    from ledgerflow.plans import dashboard
    from ledgerflow.sources.tables import scan_layer

    use_utc(spark)
    if gold_path is None:
        stored_gold(spark, data_dir)
        gold_path = input_store(spark, data_dir).current("gold")
    return dashboard.figures(scan_layer(spark, gold_path, schemas.GOLD))


def anonymous_export(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Gold without ids and rare customer profiles, stored apart from Gold and read back."""
    from ledgerflow.plans import exports

    store = lasting_store(spark, "exportacao", data_dir)
    store.write(exports.anonymous_export(stored_gold(spark, data_dir), k), "anonima")
    return store.read("anonima")


def impossible_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions too far from the same customer's previous one for the time between."""
    from ledgerflow.plans import alerts

    use_utc(spark)
    return alerts.impossible_travel(stored_valid(spark, data_dir))


def transaction_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean transaction described by the same customer's earlier ones."""
    from ledgerflow.plans import history

    use_utc(spark)
    return history.history_features(stored_valid(spark, data_dir))


def fraud_patterns(spark: SparkSession, data_dir: str, suporte: float = 1.0) -> DataFrame:
    """Combinations of up to three traits with more fraud than usual, each covering at least
    ``suporte`` percent of the labelled rows."""
    from ledgerflow.plans import patterns

    return patterns.fraud_patterns(stored_gold(spark, data_dir), suporte)


def recover_rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected transactions that another copy or a repaired taxpayer number saves, stored apart from
    Silver and read back."""
    from ledgerflow.plans import corrections

    rejected = quarantine_invalid_transactions(spark, data_dir)
    store = lasting_store(spark, "recuperadas", data_dir)
    store.write(corrections.recover_rejected(read_transactions(spark, data_dir), rejected), "recuperadas")
    return store.read("recuperadas")


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of every customer's profile: first those of all loads but the last, then, on the
    stored history, that of the last one, as every day adds its load."""
    from ledgerflow.plans import history

    use_utc(spark)
    raw, store = read_transactions(spark, data_dir), fresh_store(spark, "perfis")
    last = raw.agg(F.max("timestamp_carga").alias("ultima"))
    latest = raw.join(F.broadcast(last), F.col("timestamp_carga") == F.col("ultima"), "left_semi")
    earlier = raw.join(F.broadcast(last), F.col("timestamp_carga") < F.col("ultima"), "left_semi")
    store.write(history.extend_profiles(None, earlier), "perfis")
    store.write(history.extend_profiles(store.read("perfis"), latest), "perfis")
    return store.read("perfis")


# -- versions and erasure ----------------------------------------------------------


def gold_version_diff(spark: SparkSession, data_dir: str, desde: str = "2026-12-01 00:00:00") -> DataFrame:
    """What the loads stamped ``desde`` (UTC) or later changed in Gold."""
    from ledgerflow.plans.versions import compare_versions

    new = stored_gold(spark, data_dir)
    earlier = read_transactions(spark, data_dir).where(F.col("timestamp_carga") < F.lit(desde).cast("timestamp"))
    store = fresh_store(spark, "gold-anterior")
    # Stored once, as the steps that follow read them several times.
    store.write(layers.survivors(earlier), "validas")
    silver = layers.enrich(store.read("validas"), entries(spark, data_dir), fraud_rows(spark, data_dir), marketing_rows(spark, data_dir))
    store.write(silver.select(*schemas.SILVER_COLUMNS), "silver")
    store.write_scanned(layers.build_gold(store.read("silver", schemas.SILVER)), "gold", ["data_part"])
    return compare_versions(store.read("gold", schemas.GOLD), new)


def erase_customer(spark: SparkSession, data_dir: str, clientes: list[str] | None = None) -> DataFrame:
    """Layers built from ``data_dir``, then rid of ``clientes`` (by default the customer with the most
    rows); returns what is left of Gold, read back from storage."""
    from ledgerflow.plans import erasure

    store = fresh_store(spark, "exclusao")
    DailyRun(spark, Sources.in_folder(data_dir), store, as_of=DEFAULT_AS_OF).run()
    if clientes is None:
        customers = erasure.busiest_customer(read_transactions(spark, data_dir))
    else:
        customers = spark.createDataFrame([(c,) for c in clientes], "id_cliente string")
    erasure.erase_customers(store, customers)
    return store.read("gold", schemas.GOLD)


# -- lookups and single operators over the landed rows ---------------------------


def bank_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import bank_name_lookup as lookup

    return lookup(read_transactions(spark, data_dir))


def mask_cpf(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import mask_table

    return mask_table(read_transactions(spark, data_dir))


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import hour_table

    return hour_table(read_transactions(spark, data_dir))


def global_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row, repeats included, numbered by id then the other columns."""
    from ledgerflow.operators.numbering import global_row_number as number

    use_utc(spark)
    return number(read_transactions(spark, data_dir), ["id_transacao"], nulls_first=True)


def assign_location(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.operators.location import assign_location as locate

    use_utc(spark)
    valid = stored_valid(spark, data_dir).select("id_transacao")
    return locate(valid, entries(spark, data_dir)).select("id_transacao", "cidade", "estado")


def _numbered_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.operators.numbering import global_row_number as number

    valid = stored_valid(spark, data_dir).select("id_transacao")
    return number(valid, ["id_transacao"], tie_break=False)


def attach_fraud_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors by id take the label of the same-numbered card-fraud row by time."""
    from ledgerflow.operators.positional import attach_by_position

    use_utc(spark)
    side = layers.number_fraud_side(fraud_rows(spark, data_dir))
    return attach_by_position(_numbered_survivors(spark, data_dir), side, {"fraude": T.LongType()}).select(
        "id_transacao", "row_num", "fraude"
    )


def attach_loan_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors by id take the loan text of the same-numbered marketing row by job."""
    from ledgerflow.operators.positional import attach_by_position

    use_utc(spark)
    side = layers.number_marketing_side(marketing_rows(spark, data_dir))
    return attach_by_position(_numbered_survivors(spark, data_dir), side, {"emprestimo": T.StringType()}).select(
        "id_transacao", "row_num", "emprestimo"
    )


def enrich_missing_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built while both side tables are absent from their paths: the run warns
    once per missing side and keeps ``fraude`` and ``emprestimo`` as typed nulls."""
    store = fresh_store(spark, "sem-laterais")
    d = data_dir.rstrip("/")
    missing = f"{store.root}/ausente"
    sources = Sources(
        transactions=f"{d}/transacoes.parquet",
        municipalities=f"{d}/municipios.parquet",
        fraud=f"{missing}/fraude_cartao.parquet",
        marketing=f"{missing}/marketing_bancario.parquet",
    )
    run = DailyRun(spark, sources, store, as_of=DEFAULT_AS_OF)
    for stage in ["ingest_fraud", "ingest_marketing", "silver"]:
        getattr(run, f"_stage_{stage}")()
    return store.read("silver", schemas.SILVER).select("id_transacao", "fraude", "emprestimo")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from landed rows through each cleaning rule to labelled Silver rows."""
    from functools import reduce

    from ledgerflow.functions.cpf import has_cpf_length, has_cpf_punctuation

    raw = read_transactions(spark, data_dir)
    deduped = stored_dedup(spark, data_dir)
    silver = stored_silver(spark, data_dir)
    valor_ok = F.col("valor") > 0
    length_ok = valor_ok & has_cpf_length(F.col("cpf"))
    punct_ok = length_ok & has_cpf_punctuation(F.col("cpf"))
    parts = [
        raw.agg(F.count(F.lit(1)).alias("recebidas")),
        deduped.agg(
            F.count(F.lit(1)).alias("sem_repeticao"),
            F.count_if(valor_ok).alias("valor_positivo"),
            F.count_if(length_ok).alias("cpf_tamanho"),
            F.count_if(punct_ok).alias("cpf_pontuacao"),
        ),
        silver.agg(
            F.count("fraude").alias("com_rotulo"),
            F.count_if(F.col("fraude") == 1).alias("fraudes"),
            F.count("emprestimo").alias("com_emprestimo"),
        ),
    ]
    stacked = [
        p.selectExpr(f"stack({len(p.columns)}, {', '.join(f'{chr(39)}{c}{chr(39)}, `{c}`' for c in p.columns)}) as (etapa, linhas)")
        for p in parts
    ]
    return reduce(DataFrame.unionByName, stacked).select("etapa", F.col("linhas").cast("bigint"))


# -- profiles of the landed tables ------------------------------------------------


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import duplicate_conflicts as conflicts

    use_utc(spark)
    return conflicts(read_transactions(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import late_arrivals as late

    use_utc(spark)
    return late(read_transactions(spark, data_dir))


def load_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import load_quality_by_batch as per_load

    use_utc(spark)
    return per_load(read_transactions(spark, data_dir))


def score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import score_consistency as scores

    return scores(read_transactions(spark, data_dir))


def shared_cpf_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import shared_cpf_customers as shared

    return shared(read_transactions(spark, data_dir))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import customer_activity as activity

    use_utc(spark)
    return activity(stored_valid(spark, data_dir))


def marketing_loan_share_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import marketing_loan_share_by_job as share

    return share(marketing_rows(spark, data_dir))


def fraud_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans.profiling import fraud_class_balance as balance

    return balance(fraud_rows(spark, data_dir))


def customer_credit_score(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One score from 300 to 850 per customer, from ``seed`` and the id only."""
    from ledgerflow.functions.hashing import uniform_int

    customers = read_transactions(spark, data_dir).select("id_cliente").distinct()
    return customers.select("id_cliente", uniform_int(f"score{seed}", F.col("id_cliente"), 300, 850).alias("score_credito"))


# -- data quality -------------------------------------------------------------------


def _bronze_and_silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_transactions(spark, data_dir), stored_silver(spark, data_dir)


def check_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans import quality

    return quality.check_unique_ids(*_bronze_and_silver(spark, data_dir))


def check_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans import quality

    return quality.check_positive_amounts(*_bronze_and_silver(spark, data_dir))


def check_cpf_format(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans import quality

    return quality.check_cpf_format(*_bronze_and_silver(spark, data_dir))


def check_accepted_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerflow.plans import quality

    return quality.check_accepted_banks(*_bronze_and_silver(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checks over the three layers, stored as a table and read back."""
    from ledgerflow.plans import quality

    bronze, silver = _bronze_and_silver(spark, data_dir)
    report = quality.data_quality_report(bronze, silver, stored_gold(spark, data_dir))
    store = input_store(spark, data_dir)
    store.write(report, "qualidade")
    return store.read("qualidade")


# -- approximate aggregates -----------------------------------------------------------


def distinct_customers_per_day_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per day (HyperLogLog++, relative error ``rsd``)."""
    silver = stored_silver(spark, data_dir)
    return (
        silver.where(F.col("data_transacao").isNotNull())
        .groupBy(F.to_date("data_transacao").alias("dia"))
        .agg(F.approx_count_distinct("id_cliente", rsd).alias("clientes"))
    )


def heavy_hitter_customers_approx(spark: SparkSession, data_dir: str, s: float = 0.01) -> DataFrame:
    """Customers holding at least a share ``s`` of Silver rows, with their counts."""
    from ledgerflow.operators.frequent import frequent_values

    return frequent_values(stored_silver(spark, data_dir), "id_cliente", s, "qtd_estimada")


# -- side files --------------------------------------------------------------------------


def ingest_fraud_labels(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Land the card-fraud rows as Parquet with ``fraude`` and a date stamp."""
    from ledgerflow.plans import ingest

    store = lasting_store(spark, "diario", data_dir)
    store.write(ingest.land_fraud_labels(fraud_rows(spark, data_dir), as_of), "fraude")
    return store.read("fraude")


def ingest_marketing(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Land the bank-marketing rows as Parquet with a date stamp."""
    from ledgerflow.plans import ingest

    store = lasting_store(spark, "diario", data_dir)
    store.write(ingest.land_marketing(marketing_rows(spark, data_dir), as_of), "marketing")
    return store.read("marketing")


def _csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "linhas_csv", schemas.CSV_LINES).select("arquivo", "num_linha", "texto")


def parse_marketing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed marketing rows from landed CSV lines; rejected lines are stored apart."""
    from ledgerflow.sources.csv_lines import parse_csv_lines

    parsed, rejected = parse_csv_lines(_csv_lines(spark, data_dir))
    store = fresh_store(spark, "csv")
    store.write(rejected, "quarentena_csv")
    return parsed


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines that cannot be parsed, with the reason, stored and read back."""
    from ledgerflow.sources.csv_lines import parse_csv_lines

    _, rejected = parse_csv_lines(_csv_lines(spark, data_dir))
    store = fresh_store(spark, "csv")
    store.write(rejected, "quarentena_csv")
    return store.read("quarentena_csv")


def read_zipped_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed marketing rows from every zip archive under ``folder``; the lines that
    cannot be parsed are stored apart.  Archives are only read."""
    from ledgerflow.sources.csv_lines import parse_csv_lines
    from ledgerflow.sources.zipped import read_zipped_lines

    parsed, rejected = parse_csv_lines(read_zipped_lines(spark, folder))
    store = fresh_store(spark, "zip-quarentena")
    store.write(rejected, "quarentena_csv")
    return parsed


def load_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries(spark, data_dir)


# -- counter -------------------------------------------------------------------------------


def update_daily_counter(
    spark: SparkSession, data_dir: str, run_day: str = DEFAULT_AS_OF, qtd_nova: int = 0
) -> DataFrame:
    """Fold the counter log and a run's count into the stored counter and return totals."""
    from ledgerflow.plans import counter

    log_entries = read_table(spark, data_dir, "contador_incrementos", schemas.COUNTER_LOG)
    store = lasting_store(spark, "contador", data_dir)
    return counter.update(store, log_entries, run_day, qtd_nova, f"run:{uuid.uuid4().hex}")


def counter_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the counter log written as one JSON object file, read back as rows."""
    from ledgerflow.plans import counter
    from ledgerflow.sources.counter_file import read_counter_json, write_counter_json

    log_entries = read_table(spark, data_dir, "contador_incrementos", schemas.COUNTER_LOG)
    totals = counter.totals(counter.log_increments(log_entries))
    path = fresh_store(spark, "contador-json").root + "/contador.json"
    write_counter_json(totals, path)
    return read_counter_json(spark, path)


# -- whole runs ------------------------------------------------------------------------------


def daily_medallion_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The whole daily batch over the layers of the run before; returns Gold read back from storage."""
    store = lasting_store(spark, "diario", data_dir)
    return DailyRun(spark, Sources.in_folder(data_dir), store, as_of=as_of).run()


def restart_daily_run(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A daily run stopped after Silver and started again: it resumes at Gold, adds to
    the counter once, and returns the same Gold as an uninterrupted run."""
    from ledgerflow.plans.medallion import StageStopped

    store = lasting_store(spark, "retomada", data_dir)
    run = DailyRun(spark, Sources.in_folder(data_dir), store, as_of=as_of)
    try:
        run.run(stop_after="silver")
    except StageStopped as stopped:
        log.info("run %s stopped after %s; resuming", run.run_id, stopped)
    again = DailyRun(spark, Sources.in_folder(data_dir), store, as_of=as_of)
    return again.run()


def split_loads(store: LayerStore, raw: DataFrame) -> dict:
    """Store landed transactions in one folder per load; return the folders by
    ``timestamp_carga``, ascending."""
    stored = store.write(raw.withColumn("carga", F.unix_micros("timestamp_carga")), "cargas", partition_by=["carga"])
    stamps = raw.select("timestamp_carga", F.unix_micros("timestamp_carga").alias("carga")).distinct()
    return {r["timestamp_carga"]: f"{stored}/carga={r['carga']}" for r in stamps.orderBy("carga").collect()}


def incremental_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every load into the stored table, the last one twice (which changes nothing), and
    return the kept ids."""
    from ledgerflow.plans import incremental

    store = fresh_store(spark, "upsert")
    raw = read_transactions(spark, data_dir)
    paths = split_loads(store, raw)
    if not paths:
        return incremental.clean_view(raw)
    loads = {stamp: spark.read.schema(schemas.RAW_TRANSACTIONS).parquet(path) for stamp, path in paths.items()}
    table = incremental.IncrementalTable(store)
    table.merge_all(loads)
    last = max(loads)
    table.merge(loads[last], last)
    return incremental.clean_view(table.current())


# -- fraud classifier ---------------------------------------------------------------------------


def _model(spark: SparkSession, data_dir: str):
    from pyspark.ml import PipelineModel

    from ledgerflow.plans import classifier

    store = input_store(spark, data_dir)
    path = store.path("modelo")
    # Training passes over the rows many times; they are split and numbered once.
    split = classifier.split(fraud_rows(spark, data_dir)).checkpoint()
    if fs.exists(spark, f"{path}/_PRONTO"):
        return PipelineModel.load(f"{path}/atual"), split
    model = classifier.train(split.where(~F.col("teste")))
    model.write().overwrite().save(f"{path}/atual")
    fs.write_text(spark, f"{path}/_PRONTO", "ok")
    return model, split


def train_fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the card-fraud rows; report the held-out ROC area."""
    from ledgerflow.plans import classifier

    model, split = _model(spark, data_dir)
    scored = classifier.score(model, split.where(F.col("teste")))
    counts = split.agg(F.count_if(~F.col("teste")).alias("n_treino"), F.count_if(F.col("teste")).alias("n_teste"))
    area = classifier.auc(scored)
    return counts.select("n_treino", "n_teste", F.lit(area).alias("auc_teste"))


def score_fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of each held-out card-fraud row from the kept model."""
    from ledgerflow.plans import classifier

    model, split = _model(spark, data_dir)
    return classifier.score(model, split.where(F.col("teste")))

"""The daily run: land side files, build and store Bronze, Silver and Gold, update
the daily counter.  Stages are resumable and each stored layer is published
atomically (see ``ledgerflow.sources.store``).
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import counter as counter_plan
from ledgerflow.plans import ingest
from ledgerflow.plans.layers import (
    build_bronze,
    build_gold,
    dedup_stored,
    enrich,
    rejection_reason,
    typed_survivors,
)
from ledgerflow.sources import fs
from ledgerflow.sources.municipalities import load_municipalities
from ledgerflow.sources.store import LayerStore

log = logging.getLogger(__name__)

STAGES = ["ingest_fraud", "ingest_marketing", "bronze", "silver", "gold", "counter"]
# Stages of one group do not read each other's output, so they run side by side
# (Spark takes jobs from several threads); groups run in order.
STAGE_GROUPS = [["ingest_fraud", "ingest_marketing", "bronze"], ["silver"], ["gold"], ["counter"]]

# The store's marker of the run that is not finished yet: its day and id.
OPEN_RUN = "aberta"
# What a run notes for a side table that it could not land.
ABSENT = "ausente"


@dataclass
class Sources:
    """Paths of the run's inputs.  The side tables ``fraud`` and ``marketing`` may be Parquet,
    ``.csv`` or ``.zip``."""

    transactions: str
    municipalities: str
    fraud: str | None = None
    marketing: str | None = None
    counter_log: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> "Sources":
        d = data_dir.rstrip("/")
        return cls(
            transactions=f"{d}/transacoes.parquet",
            municipalities=f"{d}/municipios.parquet",
            fraud=f"{d}/fraude_cartao.parquet",
            marketing=f"{d}/marketing_bancario.parquet",
            counter_log=f"{d}/contador_incrementos.parquet",
        )


class StageStopped(RuntimeError):
    """Raised by a run asked to stop after a stage (used to rehearse recovery)."""


@dataclass
class DailyRun:
    spark: SparkSession
    sources: Sources
    store: LayerStore
    as_of: str = "2026-12-02"
    run_id: str | None = None
    numbering: dict = field(default_factory=dict)

    # -- inputs ---------------------------------------------------------------
    def raw(self) -> DataFrame:
        if not fs.exists(self.spark, self.sources.transactions):
            raise FileNotFoundError(f"landed transactions not found: {self.sources.transactions}")
        return self.spark.read.schema(schemas.RAW_TRANSACTIONS).parquet(self.sources.transactions)

    def _land_side(self, layer: str, path: str | None, schema, name: str, land) -> None:
        """Store today's copy of a side table and note where it lies.  A table that is missing or
        damaged is noted as absent with one warning, and its columns stay null."""
        landed = ABSENT
        try:
            if path is None or not fs.exists(self.spark, path):
                log.warning("side table %s is missing at %s; its columns stay null", name, path)
            else:
                landed = self.store.write(land(ingest.read_side_file(self.spark, path, schema), self.as_of), layer)
        except (PySparkException, Py4JJavaError) as error:
            if self._readable(path, schema):
                raise  # the input is whole, so storing it failed
            log.warning("side table %s at %s cannot be read; its columns stay null: %s", name, path, str(error)[:200])
        self.store.mark(f"{self.run_id}.{layer}", landed)

    def _readable(self, path: str, schema) -> bool:
        """Whether every row of a side file can be read."""
        try:
            ingest.read_side_file(self.spark, path, schema).write.format("noop").mode("overwrite").save()
        except (PySparkException, Py4JJavaError):
            return False
        return True

    def landed_side(self, layer: str, schema) -> DataFrame | None:
        """The copy of a side table that this run landed, or None.  An earlier run's is never used."""
        landed = self.store.marker(f"{self.run_id}.{layer}")
        if landed in (None, ABSENT):
            return None
        stored = self.spark.read.parquet(landed)
        return stored.withColumnsRenamed({"fraude": "Class"}).select(*schema.names)

    # -- stages ---------------------------------------------------------------
    def _done(self, stage: str) -> bool:
        return self.store.marker(f"{self.run_id}.{stage}") is not None

    def _finish(self, stage: str) -> None:
        self.store.mark(f"{self.run_id}.{stage}")

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run every unfinished stage and return the stored Gold rows.

        The store remembers a run until it is finished.  A run for the same day that starts
        on it then goes on at the first unfinished stage, whatever process it starts in.
        ``stop_after`` raises ``StageStopped`` once the group holding that stage is finished.
        """
        if self.run_id is None:
            day, _, unfinished = (self.store.marker(OPEN_RUN) or "").partition(" ")
            self.run_id = unfinished if unfinished and day == self.as_of else uuid.uuid4().hex[:12]
        self.store.mark(OPEN_RUN, f"{self.as_of} {self.run_id}")
        for group in STAGE_GROUPS:
            todo = [stage for stage in group if not self._done(stage)]
            if len(todo) > 1:
                with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                    list(pool.map(self._run_stage, todo))
            elif todo:
                self._run_stage(todo[0])
            if stop_after in group:
                raise StageStopped(stop_after)
        self.store.mark(OPEN_RUN, "")
        return self.store.read("gold", schemas.GOLD)

    def _run_stage(self, stage: str) -> None:
        started = time.time()
        getattr(self, f"_stage_{stage}")()
        self._finish(stage)
        log.info("stage %s finished in %.2fs", stage, time.time() - started)

    def _stage_ingest_fraud(self) -> None:
        self._land_side("fraude", self.sources.fraud, schemas.FRAUD_CSV, "fraude_cartao", ingest.land_fraud_labels)

    def _stage_ingest_marketing(self) -> None:
        self._land_side("marketing", self.sources.marketing, schemas.MARKETING_CSV, "marketing_bancario", ingest.land_marketing)

    def _stage_bronze(self) -> None:
        self.store.write_scanned(build_bronze(self.raw()), "bronze", ["data_transacao"])

    def _stage_silver(self) -> None:
        # The deduplicated rows are stored once with their rejection reason; Silver,
        # the quarantine and later profiles read them instead of recomputing the dedup.
        checked = dedup_stored(self.raw()).withColumn("motivo", rejection_reason())
        self.store.write(checked, "dedup")
        deduped = self.store.read("dedup")
        # Counting the stored rows scans one column of the written files.
        n_valid = deduped.where(F.col("motivo").isNull()).count()
        entries = load_municipalities(self.spark, self.sources.municipalities, check_empty=False)
        fraud = self.landed_side("fraude", schemas.FRAUD_CSV)
        marketing = self.landed_side("marketing", schemas.MARKETING_CSV)
        valid = deduped.where(F.col("motivo").isNull()).drop("motivo")
        silver = enrich(
            typed_survivors(valid), entries, fraud, marketing, survivors_total=n_valid, **self.numbering
        ).select(*schemas.SILVER_COLUMNS)
        self.store.write(silver, "silver")
        log.info("silver: %s valid rows", n_valid)
        self.store.write(deduped.where(F.col("motivo").isNotNull()).select("id_transacao", "motivo"), "quarentena")

    def _stage_gold(self) -> None:
        silver = self.store.read("silver", schemas.SILVER)
        self.store.write_scanned(build_gold(silver), "gold", ["data_part"])

    def _stage_counter(self) -> None:
        gold = self.store.read("gold", schemas.GOLD)
        rows = gold.count()
        log_entries = None
        if self.sources.counter_log and fs.exists(self.spark, self.sources.counter_log):
            log_entries = self.spark.read.schema(schemas.COUNTER_LOG).parquet(self.sources.counter_log)
        counter_plan.apply_run(self.store, log_entries, self.as_of, rows, self.run_id)

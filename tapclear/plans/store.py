"""A settlement store: the given tables plus everything that was committed since.

Parquet files cannot be updated in place, and paying merchants changes several tables at once. The store
therefore never rewrites a file. Each change first writes its rows to a folder of its own. It then publishes
a new *state*: a small file that names, for each table, the folders that make it up. Readers take
the newest state, so they see all of a change or nothing, and a change that stops midway leaves no trace.

A state lists these folders, "given" standing for the given tables:

* ``paid``        ledger rows that carry a payment's reference,
* ``open``        unpaid rows of known merchants, and rows that no settlement has looked at yet,
* ``unpayable``   unpaid rows whose terminal leads to no merchant; they are only read, not written again,
* ``settlements`` payments, ``printed`` those in a bank file with the bank details it used,
* ``reopened``    references of payments that were taken back, which cancel their rows when read,
* ``quarantine``  feed rows held for review,
* ``bank_details`` versions of merchants' bank details,
* ``unreported``  those of the open rows that no run has compared for its fraud report yet,

and it has the end of every successful run. Run attempts are also events under ``run_events/``; a run's success is part of its
state, so its rows and its outcome become visible together.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.operators import runs as rn
from tapclear.session import shared_work_dir
from tapclear.sources.folders import create_once, exists, list_names, move, read_text, write_text
from tapclear.sources.schemas import FEED_COLUMNS, LEDGER, MERCHANT_BANK_DETAILS, SETTLEMENTS
from tapclear.sources.tables import Tables

GIVEN = "given"
PRINTED = "lodgement_ref string, account_title string, account_number string, org_title string, org_account string"
#: Seconds after which a version that was claimed but never published counts as abandoned.
CLAIM_SECONDS = 10


@dataclass(frozen=True)
class State:
    """Which folders make up each table; a change makes a new one from it."""

    version: int = 0
    runs: list = field(default_factory=list)
    paid: list = field(default_factory=lambda: [GIVEN])
    open: list = field(default_factory=lambda: [GIVEN])
    unpayable: list = field(default_factory=list)
    settlements: list = field(default_factory=lambda: [GIVEN])
    printed: list = field(default_factory=list)
    reopened: list = field(default_factory=list)
    quarantine: list = field(default_factory=list)
    unreported: list = field(default_factory=list)
    bank_details: list = field(default_factory=lambda: [GIVEN])

    def plus(self, **more: str | dict) -> State:
        """With one more entry in each of the named lists."""
        return replace(self, **{name: [*getattr(self, name), entry] for name, entry in more.items()})


class SettlementStore:
    def __init__(self, spark: SparkSession, base_dir: str, root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = root.rstrip("/")
        self.base = Tables(spark, base_dir)

    @classmethod
    def create(cls, spark: SparkSession, base_dir: str, root: str | None = None) -> SettlementStore:
        """A new store over the tables in ``base_dir`` without changes (under the shared work folder by default)."""
        if root is None:
            root = f"{shared_work_dir(spark)}/tapclear-stores/{uuid.uuid4().hex}"
        store = cls(spark, base_dir, root)
        spark.createDataFrame([], rn.EVENTS).write.mode("errorifexists").parquet(store.events_path("init"))
        write_text(spark, f"{store.root}/state/0.json", json.dumps(asdict(State())))
        return store

    # -- paths -----------------------------------------------------------------
    def events_path(self, name: str) -> str:
        return f"{self.root}/run_events/{name}"

    def run_path(self, run_id: int, part: str) -> str:
        return f"{self.root}/run/{run_id}/{part}"

    def new_folder(self, kind: str) -> str:
        """A folder for one change's rows, as states name it: below the store's root."""
        return f"changes/{kind}-{uuid.uuid4().hex}"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    # -- states ----------------------------------------------------------------
    def state(self) -> State:
        """The newest published state."""
        newest = max(int(n.removesuffix(".json")) for n in list_names(self.spark, f"{self.root}/state") if n.endswith(".json"))
        return State(**json.loads(read_text(self.spark, f"{self.root}/state/{newest}.json")))

    def commit(self, change: Callable[[State], State]) -> State:
        """Publish what ``change`` makes of the newest state; it is called again if another change came first."""
        number, since = 0, time.monotonic()
        while True:
            now = self.state()
            if now.version >= number:
                number, since = now.version + 1, time.monotonic()
            if create_once(self.spark, f"{self.root}/state/{number}.claimed"):
                new, written = replace(change(now), version=number), f"{self.root}/state/{number}.writing"
                write_text(self.spark, written, json.dumps(asdict(new)))
                move(self.spark, written, f"{self.root}/state/{number}.json")
                return new
            if time.monotonic() - since > CLAIM_SECONDS:  # its writer stopped before publishing
                number, since = number + 1, time.monotonic()
            time.sleep(0.1)

    # -- runs ------------------------------------------------------------------
    def events(self) -> DataFrame:
        """Start and end events of all the store's attempts."""
        ends = [(r["run_id"], 1, dt.datetime.fromisoformat(r["ended"]), dt.date.fromisoformat(r["business_date"]), "SUCCESS", r["remarks"]) for r in self.state().runs]
        stored = self.spark.read.schema(rn.EVENTS).parquet(f"{self.root}/run_events/*")
        return stored.unionByName(self.spark.createDataFrame(ends, rn.EVENTS)) if ends else stored

    def append_event(self, run_id: int, seq: int, business_date: dt.date, outcome: str | None, remarks: str | None) -> None:
        self.append_events([(run_id, seq, business_date, outcome, remarks)])

    def append_events(self, events: list[tuple]) -> None:
        """Append (run_id, event_seq, business_date, outcome, remarks) rows at the present time, all at once."""
        if events:
            rows = [(run_id, seq, dt.datetime.now(), *rest) for run_id, seq, *rest in events]
            self.spark.createDataFrame(rows, rn.EVENTS).coalesce(1).write.mode("errorifexists").parquet(self.events_path(uuid.uuid4().hex))

    def open_run(self, business_date: dt.date) -> int:
        """Write a new run's start row; returns its id, which no other attempt gets."""
        run_id = (self.runs().agg(F.max("run_id")).first()[0] or 0) + 1
        while not create_once(self.spark, f"{self.root}/run_ids/{run_id}"):
            run_id += 1
        self.append_event(run_id, 0, business_date, None, None)
        return run_id

    def runs(self) -> DataFrame:
        """The runs table: given runs and the store's own, folded from their events."""
        return rn.fold_events(rn.runs_as_events(self.base.runs).unionByName(self.events()))

    def committed_runs(self, state: State | None = None) -> list[int]:
        """Ids of the store's runs that succeeded, in order (one per business day)."""
        return [r["run_id"] for r in (state or self.state()).runs]

    def committed_on(self, business_date: dt.date) -> list[int]:
        """Ids of the store's runs that succeeded for the date."""
        return [r["run_id"] for r in self.state().runs if r["business_date"] == business_date.isoformat()]

    # -- tables ----------------------------------------------------------------
    def write(self, df: DataFrame, folder: str) -> DataFrame:
        """Write rows to a new folder below the root and read them from there."""
        path = f"{self.root}/{folder}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def written(self, folder: str) -> bool:
        return exists(self.spark, f"{self.root}/{folder}")

    def _read(self, folders: list[str], schema, given: DataFrame | None = None) -> DataFrame:
        own = [f"{self.root}/{f}" for f in folders if f != GIVEN]
        rows = self.spark.read.schema(schema).parquet(*own) if own else self.spark.createDataFrame([], schema)
        if given is None or GIVEN not in folders:
            return rows
        return given.unionByName(rows) if own else given

    def _without_reopened(self, rows: DataFrame, state: State) -> DataFrame:
        if not state.reopened:
            return rows
        return rows.join(self._read(state.reopened, "lodgement_ref string"), "lodgement_ref", "left_anti").select(*rows.columns)

    def unlooked_rows(self, state: State) -> DataFrame:
        """Unpaid rows, apart from those that were found to be unpayable."""
        return self._read(state.open, LEDGER, self.base.ledger.where(F.col("lodgement_ref").isNull()))

    def unpayable_rows(self, state: State) -> DataFrame:
        return self._read(state.unpayable, LEDGER)

    def open_rows(self, state: State | None = None) -> DataFrame:
        """All unpaid ledger rows."""
        state = state or self.state()
        rows = self.unlooked_rows(state)
        return rows.unionByName(self.unpayable_rows(state)) if state.unpayable else rows

    def paid_rows(self, state: State | None = None) -> DataFrame:
        state = state or self.state()
        return self._without_reopened(self._read(state.paid, LEDGER, self.base.ledger.where(F.col("lodgement_ref").isNotNull())), state)

    def ledger(self, state: State | None = None) -> DataFrame:
        state = state or self.state()
        if (state.paid, state.open, state.unpayable, state.reopened) == ([GIVEN], [GIVEN], [], []):
            return self.base.ledger
        return self.paid_rows(state).unionByName(self.open_rows(state))

    def suspects(self, state: State) -> DataFrame:
        """Balance-break suspects (with ``seq``) kept by the last committed run."""
        return self.spark.read.parquet(self.run_path(self.committed_runs(state)[-1], "suspects"))

    def all_settlements(self, state: State | None = None) -> DataFrame:
        """Payments as they were made, also those taken back since, whose references are never used again."""
        return self._read((state or self.state()).settlements, SETTLEMENTS, self.base.settlements)

    def settlements(self, state: State | None = None) -> DataFrame:
        """Given and committed payments that stand, with print status T once a bank file had them."""
        state = state or self.state()
        standing = self._without_reopened(self.all_settlements(state), state)
        if not state.printed:
            return standing
        printed = self.printed(state).select("lodgement_ref").distinct().withColumn("_printed", F.lit(True))
        return standing.join(printed, "lodgement_ref", "left").select(
            "lodgement_ref", "merchant_id", "amount_cents", "settlement_date",
            F.when(F.col("_printed"), F.lit("T")).otherwise(F.col("print_status")).alias("print_status"), "settlement_seq",
        )

    def printed(self, state: State | None = None) -> DataFrame:
        """Payments that the store's bank files had, with the titles and accounts printed for payee and payer."""
        return self._read((state or self.state()).printed, PRINTED)

    def quarantine(self, state: State | None = None) -> DataFrame:
        """Feed rows held for review."""
        return self._read((state or self.state()).quarantine, self.base.raw_transactions.select(*FEED_COLUMNS).schema.add("reason", "string"))

    def bank_details(self, state: State | None = None) -> DataFrame:
        """All versions of merchants' bank details."""
        return self._read((state or self.state()).bank_details, MERCHANT_BANK_DETAILS, self.base.merchant_bank_details)

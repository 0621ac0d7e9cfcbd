"""The command line: one subcommand for each job, all working on the lake in one storage folder."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanstrata.catalog import ANALYSES
from loanstrata.models import challenger, default_model, recovery_model, segments
from loanstrata.operators.imputation import FillPolicy
from loanstrata.plans import bronze, cleaning, gold, refresh, sample, silver, star
from loanstrata.plans.lake import Lake
from loanstrata.schema import MissingColumnsError
from loanstrata.servicing.arrivals import GrowingBronze
from loanstrata.servicing.book import LoanBook
from loanstrata.servicing.live_mart import LiveCreditSummary
from loanstrata.servicing.snapshots import capture_changes
from loanstrata.servicing.statuses import StatusHistory
from loanstrata.session import build_session
from loanstrata.sources import csv_files, storage
from loanstrata.sources.batches import BatchStore
from loanstrata.streaming import dashboards, defaults, messages
from loanstrata.streaming.job import read_feed_stream

log = logging.getLogger(__name__)

# Each job with the names of its inputs.
_STREAMING_JOBS = {
    "land": (messages.LandMessages,),
    "clean": (messages.CleanMessages, "fills"),
    "score": (messages.ScoreMessages, "fills", "model"),
    "grade-kpis": (dashboards.LiveGradeKpis, "bronze"),
    "weekly-arrears": (dashboards.WeeklyRegionArrears, "state_regions"),
    "default-alerts": (defaults.DefaultAlerts, "bronze"),
    "arrears-to-default": (defaults.ArrearsToDefault,),
}
_MODEL_STEPS = {
    "train-default": default_model.train,
    "score-open-loans": default_model.score_open_loans,
    "train-challenger": challenger.train,
    "score-held-out": challenger.score_held_out,
    "explain-open-loans": challenger.explain_open_loans,
    "train-recovery": recovery_model.train,
    "segment-borrowers": segments.segment_borrowers,
}


class UsageError(ValueError):
    """A job lacks an option that only it needs."""


class _Run:
    """One invocation. Its public methods are the subcommands."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self._spark = spark
        self._options = options
        self._lake = Lake(options.lake)

    def refresh(self) -> None:
        """Rebuild bronze, silver and gold in order, or a single layer from the one before."""
        options = self._options
        layers = [options.layer] if options.layer else refresh.LAYERS
        source = self._option("source") if "bronze" in layers else None
        refresh.refresh(
            self._spark, self._lake, source, layers, options.sample, self._policy()
        )

    def publish(self) -> None:
        """Rebuild silver and gold from the table that ingest-new or merge-book keeps."""
        loans = (
            self._arrivals().loans()
            if self._options.name == "arrivals"
            else self._book().read()
        )
        silver.write_silver(loans, self._lake, self._policy())
        gold.run_gold(self._spark, self._lake)

    def load_extract(self) -> None:
        """Overwrite bronze from a Parquet extract, which may lack optional columns."""
        source = self._option("source")
        bronze.load_extract(self._spark.read.parquet(source), source, self._lake)

    def ingest_new(self) -> None:
        """Add the exports that have arrived since the last run to a growing bronze table."""
        self._arrivals().ingest_new(self._option("source"))
        self._export(self._arrivals().loans)

    def quarantine(self) -> None:
        """Store the bronze rows that cleaning drops, with the reason."""
        silver.write_quarantine(self._input("bronze"), self._lake)

    def sample(self) -> None:
        """Store a weighted tenth of silver that represents every year and grade."""
        sample.write_sample(self._input("silver"), self._lake)

    def star(self) -> None:
        """Publish silver as a table of loan facts with four dimension tables."""
        star.publish_star(self._spark, self._lake, self._input("state_regions"))

    def capture_changes(self) -> None:
        """Store what a newer Parquet snapshot inserts into, updates in and deletes from bronze."""
        snapshot = self._spark.read.parquet(self._option("source"))
        capture_changes(
            self._input("bronze"), snapshot, self._lake.state("snapshot-changes")
        )

    def report(self) -> None:
        """Run a check, report or analysis, and publish it in the gold folder."""
        function, *inputs = ANALYSES[self._options.name]
        storage.publish(
            function(*map(self._input, inputs)), self._lake.gold(self._options.name)
        )

    def model(self) -> None:
        """Train a model on silver, or score silver with a stored one."""
        _MODEL_STEPS[self._options.name](self._input("silver"), self._lake)

    def merge_book(self) -> None:
        """Merge a batch of servicing messages into the book that started as bronze."""
        book = self._book()
        book.merge(self._input("feed"))
        self._export(book.read)

    def merge_mart(self) -> None:
        """Bring the live silver and monthly mart up to date with a batch of servicing messages."""
        summary = LiveCreditSummary(self._spark, self._lake.state("credit_summary"))
        summary.open(self._input("bronze"))
        summary.apply(self._input("feed"))
        self._export(summary.mart)

    def merge_history(self) -> None:
        """Merge a batch of servicing messages into the status history."""
        history = StatusHistory(self._spark, self._lake.state("status_history"))
        history.merge(self._input("feed"))
        self._export(history.read)

    def stream(self) -> None:
        """Follow the servicing feed, resuming where the last run stopped."""
        kind, *inputs = _STREAMING_JOBS[self._options.name]
        job = kind(
            self._spark, self._lake.state(self._options.name), *map(self._input, inputs)
        )
        job.start(
            read_feed_stream(self._spark, self._option("feed")), self._options.every
        ).awaitTermination()
        self._export(job.read)

    def _export(self, result: Callable[[], DataFrame]) -> None:
        if self._options.output:
            result().write.parquet(self._options.output, mode="errorifexists")

    def _arrivals(self) -> GrowingBronze:
        return GrowingBronze(self._spark, self._lake.state("arrivals"))

    def _book(self) -> LoanBook:
        return LoanBook(
            self._input("bronze"), BatchStore(self._spark, self._lake.state("book"))
        )

    def _policy(self) -> FillPolicy:
        return FillPolicy(
            leave_unfilled=self._options.leave_unfilled,
            rank_error=self._options.median_rank_error,
        )

    def _option(self, name: str) -> str:
        if (value := getattr(self._options, name)) is None:
            raise UsageError(f"This job needs --{name.replace('_', '-')}")
        return value

    def _export_records(self) -> DataFrame:
        return csv_files.scan_exports(
            self._spark, csv_files.list_exports(self._spark, self._option("source"))
        ).records

    def _input(self, name: str):
        spark, lake = self._spark, self._lake
        stored = {
            "exports": self._export_records,
            "bronze": lambda: bronze.load_bronze(spark, lake),
            "typed": lambda: cleaning.typed_loans(bronze.load_bronze(spark, lake)),
            "silver": lambda: silver.load_silver(spark, lake),
            "fills": lambda: silver.load_fill_values(spark, lake),
            "marts": lambda: gold.load_marts(spark, lake),
            "model": lambda: default_model.load(spark, lake),
        }
        return (
            stored[name]() if name in stored else spark.read.parquet(self._option(name))
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanstrata", description="Loan portfolio analytics on Apache Spark"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    paths = {
        "source": "a CSV export or a folder of them; for load-extract, Parquet",
        "feed": "Parquet servicing messages",
        "state-regions": "the Parquet table of sales regions",
        "filters": "the Parquet table of saved filters",
        "output": "also write the job's result to this new folder, as plain Parquet",
    }

    def command(
        job: Callable, *options: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        added.add_argument("--lake", required=True, help="the storage folder")
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for option in options:
            added.add_argument(f"--{option}", metavar="PATH", help=paths[option])
        return added

    layers = command(_Run.refresh, "source")
    layers.add_argument("--layer", choices=refresh.LAYERS, help="run this layer alone")
    layers.add_argument(
        "--sample",
        type=int,
        nargs="?",
        const=bronze.DEVELOPMENT_SAMPLE_SIZE,
        metavar="N",
        help="ingest only the first N records (%(const)s if N is left out)",
    )
    for cleaner in (layers, command(_Run.publish, names=["arrivals", "book"])):
        cleaner.add_argument(
            "--leave-unfilled",
            nargs="+",
            default=(),
            metavar="COLUMN",
            help="never fill these",
        )
        cleaner.add_argument(
            "--median-rank-error",
            type=float,
            default=0,
            metavar="SHARE",
            help="allow approximate medians, as in 0.001",
        )
    command(_Run.load_extract, "source")
    command(_Run.ingest_new, "source", "output")
    command(_Run.quarantine)
    command(_Run.sample)
    command(
        _Run.report, "source", "feed", "state-regions", "filters", names=list(ANALYSES)
    )
    command(_Run.model, names=list(_MODEL_STEPS))
    for merge in (_Run.merge_book, _Run.merge_mart, _Run.merge_history):
        command(merge, "feed", "output")
    stream = command(
        _Run.stream, "feed", "state-regions", "output", names=list(_STREAMING_JOBS)
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch this often, such as '1 minute'",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanstrata").setLevel(logging.INFO)
    try:
        options.job(_Run(SparkSession.getActiveSession() or build_session(), options))
    except (storage.MissingDatasetError, MissingColumnsError, UsageError) as error:
        log.error("%s", error)
        return 1
    return 0

"""Load warehouse pick logs, study what makes picks slow, and predict how long they take."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartclock.functions.accuracy import ACCURACY_MEASURES
from cartclock.jobs import ingest, serving
from cartclock.jobs.explore import explore
from cartclock.jobs.profile import write_profile
from cartclock.jobs.study import (
    StudySettings,
    run_study,
    staged_features,
    study_exports,
)
from cartclock.models import NothingToLearnError
from cartclock.models.forest import LIGHT_FOREST, STUDY_FOREST
from cartclock.operators.cleaning import filter_by_year, valid_picks
from cartclock.operators.profiling import profiled_columns
from cartclock.plans.catalog import get_named_queries
from cartclock.plans.inputs import STUDY_YEAR
from cartclock.schema import END
from cartclock.session import build_session
from cartclock.sources import exports, versions
from cartclock.sources.csv_snapshot import write_csv_snapshot
from cartclock.sources.snapshot import Snapshot, read_pick_log
from cartclock.sources.stored import DeliveryConflictError
from cartclock.streaming.intake import start_export_ingestion

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_MAX_DISPLAY_ROWS = 50
_PATH_ARG_HELP = {
    "exports": "folder of semicolon-separated export files",
    "snapshot": "folder of the stored snapshot",
    "saved": "folder of comma-separated snapshot files",
    "picks": "a snapshot folder, or a pick log in Parquet",
    "model": "folder of the saved forest",
    "folder": "folder in which the results are published",
}


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the headers and line shapes of export files before loading them."""
    return exports.check_layouts(
        exports.get_export_folder(spark, args.exports).read().lines
    ).orderBy("file_path")


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Replace the snapshot by the valid picks in a folder of exports."""
    ingest.ingest_exports(spark, args.exports, args.snapshot)


def _rejects(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the export lines that gave no valid pick, with their file and the reason."""
    return Snapshot(spark, args.snapshot).set_aside()


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Add each new export's valid picks to the snapshot, exactly once."""
    picks = start_export_ingestion(
        spark, args.exports, args.snapshot, args.every
    ).wait()
    log.info("The snapshot holds %d picks", picks.count())


def _year(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load one year's picks from the snapshot, rebuilding it first if asked to."""
    pick_log = read_pick_log(spark, args.rebuild_from) if args.rebuild_from else None
    return ingest.load_year(
        spark, args.snapshot, args.year, rebuild=pick_log is not None, pick_log=pick_log
    )


def _export(spark: SparkSession, args: Arguments) -> None:
    """Save the valid picks as comma-separated files."""
    log.info(
        "Wrote %s",
        write_csv_snapshot(valid_picks(read_pick_log(spark, args.picks)), args.folder),
    )


def _reload(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load comma-separated snapshot files without cleaning them again."""
    return ingest.reload_saved_snapshots(spark, args.saved)


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the data profile of one year's picks, and show its alerts."""
    picks = filter_by_year(valid_picks(read_pick_log(spark, args.picks)), args.year)
    return write_profile(profiled_columns(picks), args.folder)["alerts"]


def _explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run analyses of your choice on one year's feature table."""
    return explore(
        staged_features(read_pick_log(spark, args.picks), args.year), args.analyses
    )


def _study(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the whole pick-time study for one year, and show its scores."""
    return run_study(
        read_pick_log(spark, args.picks),
        args.year,
        args.folder,
        _build_study_settings(args),
    )


def _forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Go from raw exports to predicted pick times in one run: ingest, then study."""
    return study_exports(
        spark, args.exports, args.year, args.folder, _build_study_settings(args)
    )


def _build_study_settings(args: Arguments) -> StudySettings:
    forest = replace(STUDY_FOREST, trees=args.trees)
    return StudySettings(
        rounded=args.rounded,
        split=(args.split, args.split),
        forest=forest,
        measure=args.measure,
    )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a forest on all finished picks and save it."""
    serving.train_and_save(
        read_pick_log(spark, args.picks),
        args.model,
        replace(LIGHT_FOREST, trees=args.trees),
    )


def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Estimate the picks that have no end yet with a saved forest."""
    return serving.predict_with_saved(
        read_pick_log(spark, args.picks).filter(F.isnull(END)), args.model, args.folder
    )


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """List the old versions in a result folder, which may be deleted."""
    for path in versions.superseded(spark, args.folder):
        print(path)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a folder of tables."""
    return get_named_queries()[args.name](spark, args.data_dir, **dict(args.set))


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartclock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Command, *paths: str, year: bool = False, table: bool = False
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(path, help=_PATH_ARG_HELP[path])
        if year:
            command.add_argument(
                "--year",
                type=int,
                default=STUDY_YEAR,
                help="calendar year (default %(default)s)",
            )
        if table:
            command.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
        return command

    add(_check, "exports", table=True)
    add(_ingest, "exports", "snapshot")
    add(_rejects, "snapshot", table=True)
    add(_watch, "exports", "snapshot").add_argument(
        "--every", help="keep running at this interval, e.g. '1 minute'"
    )
    add(_year, "snapshot", year=True, table=True).add_argument(
        "--rebuild-from", help="a pick log in Parquet"
    )
    add(_export, "picks", "folder")
    add(_reload, "saved", table=True)
    add(_profile, "picks", "folder", year=True)
    add(_explore, "picks", year=True, table=True).add_argument(
        "analyses",
        type=json.loads,
        nargs="+",
        help="""each as JSON, e.g. '{"kind": "group", "column": "to_pick"}'""",
    )
    for study, rounded in [
        (add(_study, "picks", "folder", year=True), False),
        (add(_forecast, "exports", "folder", year=True, table=True), True),
    ]:
        study.add_argument("--trees", type=int, default=STUDY_FOREST.trees)
        study.add_argument(
            "--measure", choices=ACCURACY_MEASURES, default=StudySettings.measure
        )
        study.add_argument(
            "--split",
            type=float,
            default=0.7,
            help="this share of this share of the dates trains",
        )
        study.add_argument(
            "--rounded",
            action=argparse.BooleanOptionalAction,
            default=rounded,
            help="round weight and volume first",
        )
    add(_train, "picks", "model").add_argument(
        "--trees", type=int, default=LIGHT_FOREST.trees
    )
    add(_predict, "picks", "model", "folder")
    add(_superseded, "folder")

    queries = get_named_queries()
    query = add(_query, table=True)
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "data_dir", help="folder that holds picks.parquet and the other tables"
    )
    query.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, e.g. year=2019",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:28}{inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    )
    return parser


def _parse_args(argv: Sequence[str] | None) -> Arguments:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _query:
        _, _, *accepted = inspect.signature(get_named_queries()[args.name]).parameters
        if any(name not in accepted for name, _ in args.set):
            parser.error(
                f"the parameters of {args.name} are: {', '.join(accepted) or 'none'}"
            )
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartclock").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except (
        AnalysisException,
        DeliveryConflictError,
        FileNotFoundError,
        NothingToLearnError,
    ) as error:
        log.error("%s", error)
        return 1
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
    return 0

"""Command-line interface: ``python -m songlab JOB ...``; spark-submit takes the same arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from songlab.errors import InvalidInputError
from songlab.models.families import FAMILIES, Family, parse_family
from songlab.plans import (
    end_to_end,
    exploration,
    importing,
    labelling,
    preparation,
    training,
    tuning,
)
from songlab.plans.reports import REPORTS, run_report, show_table
from songlab.session import start_session
from songlab.streaming import genres, intake, monitoring
from songlab.streaming.runner import AVAILABLE_NOW, TriggerConfig

JOBS: dict[str, Callable] = {
    "unpack": importing.run_unpacking,
    "import": importing.run_import,
    "quarantine": importing.run_quarantine,
    "upsert": importing.run_upsert,
    "export-catalog": importing.run_catalog_export,
    "import-labels": importing.run_label_import,
    "prepare": preparation.run_preparation,
    "prune-columns": preparation.run_column_pruning,
    "label": labelling.run_labelling,
    "fit-topics": labelling.run_topic_fitting,
    "fit-named-topics": labelling.run_named_fitting,
    "label-inferred": labelling.run_inferred_labelling,
    "label-stored": labelling.run_stored_labelling,
    "update-topics": labelling.run_topic_update,
    "refit-topics": labelling.run_topic_refit,
    "explore": exploration.run_exploration,
    "join-genres": training.run_genre_join,
    "train": training.run_training,
    "compare": training.run_comparison,
    "search": training.run_grid_search,
    "fit": training.run_fitting,
    "score": training.run_scoring,
    "assemble": tuning.run_assembly,
    "tune": tuning.run_tuning,
    "tree-rules": training.run_rule_tree,
    "all-stages": end_to_end.run_all_stages,
    "report": run_report,
    "show": show_table,
    "stream-import": intake.start_import,
    "stream-prepare": intake.start_preparation,
    "stream-missing": monitoring.start_missing_monitor,
    "stream-terms": monitoring.start_term_monitor,
    "stream-label": genres.start_labelling,
    "stream-predict": genres.start_prediction,
}


def _parse_family_arg(text: str) -> Family:
    try:
        return parse_family(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_FAMILY_HELP = (
    f"kind of classifier ({', '.join(FAMILIES)}), and any values to search in place of its own, "
    "as in random_forest:max_depth=6,8:n_trees=15"
)

# argparse options for each job parameter. Defaults come from the job function's signature.
ARGUMENTS: dict[str, dict] = {
    "root": {"help": "folder with per-song containers at any depth"},
    "data_dir": {
        "help": "folder with the catalogue's tables, each named <table>.parquet"
    },
    "path": {"help": "Parquet table"},
    "files_path": {"help": "Parquet table of song files"},
    "songs_path": {"help": "Parquet table of raw songs"},
    "text_path": {"help": "tab-separated label file, or a folder of them"},
    "prepared_path": {"help": "Parquet table of prepared songs"},
    "labelled_path": {"help": "Parquet table of prepared songs with a genre column"},
    "prepared": {"help": "Parquet table of prepared songs"},
    "labelled": {"help": "Parquet table of prepared songs with a genre column"},
    "genres_path": {"help": "Parquet table with track_id and genre"},
    "topics_path": {"help": "Parquet table with topic, term and weight"},
    "model_path": {"help": "folder of a saved classifier"},
    "catalog": {"help": "folder of the merged catalogue"},
    "output": {"help": "folder for the job's tables"},
    "matrix_path": {"help": "Parquet table with track_id, features and label"},
    "family": {"type": _parse_family_arg, "help": _FAMILY_HELP},
    "grids": {"type": _parse_family_arg, "nargs": "+", "help": _FAMILY_HELP},
    "report": {
        "choices": list(REPORTS),
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "key": {"help": "column that identifies a row (default: %(default)s)"},
    "split_by": {
        "help": "column whose equal values stay on one side (default: %(default)s)"
    },
    "genres": {"nargs": "+", "help": "names for the topics, in order"},
    "topic_count": {"type": int, "help": "number of topics"},
    "topic_counts": {
        "type": int,
        "nargs": "+",
        "help": "model sizes (default: %(default)s)",
    },
    "max_depth": {"type": int, "help": "most splits on a path (default: %(default)s)"},
    "min_leaf_rows": {
        "type": int,
        "help": "fewest tracks in a node (default: %(default)s)",
    },
    "seed": {"type": int, "help": "seed of all random choices (default: %(default)s)"},
    "folds": {
        "type": int,
        "help": "number of cross-validation folds (default: %(default)s)",
    },
    "rows": {"type": int, "help": "number of rows (default: %(default)s)"},
    "tune": {
        "action": argparse.BooleanOptionalAction,
        "help": "search the parameter grid",
    },
    "replace": {
        "action": "store_true",
        "help": "set existing tables aside instead of failing",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="songlab", description="Jobs on a song catalogue."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job to completion."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    if "every" in args:
        args["pace"] = TriggerConfig(args.pop("every"), args.pop("bytes_per_batch"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("songlab").setLevel(logging.INFO)
    try:
        result = JOBS[job](start_session(f"songlab {job}"), **args)
    except (AnalysisException, FileExistsError, InvalidInputError) as error:
        raise SystemExit(f"songlab {job}: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    if name == "pace":
        subparser.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute', after catching up",
        )
        subparser.add_argument(
            "--bytes-per-batch", type=int, default=AVAILABLE_NOW.bytes_per_batch
        )
    elif parameter.kind is parameter.KEYWORD_ONLY:
        option = f"--{name.replace('_', '-')}"
        subparser.add_argument(option, default=parameter.default, **ARGUMENTS[name])
    else:
        subparser.add_argument(name, **ARGUMENTS[name])

"""Clean, featurize and model wine reviews."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from cellarwork.columns import NUMERIC_FEATURES
from cellarwork.errors import CellarworkError, SettingError
from cellarwork.execution import stage
from cellarwork.features.space import FeatureSettings, FeatureSpace
from cellarwork.features.vocabulary import TextSettings
from cellarwork.jobs import (
    cleaning,
    featurizing,
    layout,
    merging,
    preprocessing,
    training,
)
from cellarwork.models import metrics
from cellarwork.models.learners import LEARNERS
from cellarwork.models.predictor import Predictor
from cellarwork.plans.catalog import all_queries
from cellarwork.session import build_cli_session
from cellarwork.sources import csv_files, dictionaries, exports
from cellarwork.sources.tables import read_table, select_existing_columns, write_table
from cellarwork.streaming.reviews import stage_exports
from cellarwork.streaming.running import Schedule, read_csv_file_stream

log = logging.getLogger("cellarwork")

PREDICTION_TASKS = {
    "points": training.POINTS,
    "price": training.PRICE,
    "high_score": training.IS_HIGH,
    "variety": training.VARIETY,
    "country": training.COUNTRY,
    "province": training.PROVINCE,
}


def count(text: str) -> int:
    if int(text) < 0:
        raise ArgumentTypeError("must not be negative")
    return int(text)


def fraction(text: str) -> float:
    if not float(text) > 0:
        raise ArgumentTypeError("must be above 0")
    return float(text)


OPTIONS = {
    "name": {"choices": all_queries(), "metavar": "NAME", "help": "one of %(choices)s"},
    "--data": {
        "required": True,
        "help": "folder with one <name>.parquet per input table",
    },
    "--keep": {
        "help": "folder in which to keep the tables and models that the query writes"
    },
    "--input": {"required": True, "help": "file, folder or glob of raw reviews"},
    "--format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "format of the input",
    },
    "--clean": {"required": True, "help": "the clean table"},
    "--model-ready": {"required": True, "help": "the model-ready table"},
    "--state": {
        "required": True,
        "help": "folder of the fitted cleaning and feature state",
    },
    "--model": {"required": True, "help": "folder of one trained model"},
    "--output": {"required": True, "help": "where to write"},
    "--report": {
        "help": "write the result here as Parquet instead of printing its first rows"
    },
    "--synonyms": {
        "help": "Parquet table of canonical and aliases; default: eight common grapes"
    },
    "--all-scripts": {
        "action": "store_true",
        "help": "spell names of every script in ASCII",
    },
    "--stop-words": {
        "help": "Parquet table with a column word; default: Spark's English list"
    },
    "--files": {
        "type": count,
        "default": featurizing.FEATURE_FILES,
        "help": "files of the model-ready table; 0 for one per input split (default: "
        f"{featurizing.FEATURE_FILES}; preprocess writes more for a large table)",
    },
    "--csv-files": {
        "type": count,
        "default": 1,
        "help": "files to write; 0 for one per split",
    },
    "--sample-fraction": {
        "type": fraction,
        "default": 1.0,
        "help": "featurize only this share",
    },
    "--origin": {
        "default": "new",
        "help": "label of the added rows, if the table keeps origins",
    },
    "--predict": {"required": True, "choices": PREDICTION_TASKS},
    "--learner": {"required": True, "choices": LEARNERS},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream records its progress",
    },
    "--interval": {
        "help": "such as '1 minute'; default: load what has arrived, then end"
    },
}
PATH_OPTIONS = (
    "data",
    "input",
    "synonyms",
    "stop_words",
    "clean",
    "model_ready",
    "state",
    "model",
    "output",
    "report",
    "checkpoint",
)


def preprocess(spark: SparkSession, options: Namespace) -> DataFrame:
    """Turn CSV exports into the clean table, the model-ready table and fitted state."""
    exports.require_review_headers(spark, options.input)
    return preprocessing.preprocess(
        spark,
        options.input,
        options.clean,
        options.model_ready,
        options.state,
        _load_synonyms(spark, options),
        FeatureSettings(_load_text_settings(spark, options)),
        options.files,
        options.sample_fraction,
    )


def validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Check the headers and record lengths of CSV exports."""
    return exports.validate_exports(csv_files.read_files(spark, options.input))


def clean(spark: SparkSession, options: Namespace) -> None:
    """Write the clean table and save the rules it was cleaned by."""
    raw_df, order_columns = _read_raw_reviews(spark, options)
    paths = options.clean, layout.cleaning_state(options.state)
    synonyms_df = _load_synonyms(spark, options)
    cleaning.run_cleaning(
        raw_df, synonyms_df, *paths, order_columns, all_scripts=options.all_scripts
    )


def featurize(spark: SparkSession, options: Namespace) -> None:
    """Fit the feature space on the stored clean table and write the model-ready table."""
    featurizing.run_featurizing(
        read_table(spark, options.clean),
        FeatureSettings(_load_text_settings(spark, options)),
        options.model_ready,
        layout.feature_state(options.state),
        options.files,
        options.sample_fraction,
    )


def apply(spark: SparkSession, options: Namespace) -> None:
    """Clean and featurize later reviews with the saved state."""
    feature_space = FeatureSpace.load(spark, layout.feature_state(options.state))
    featurizing.write_features(
        _clean_batch(spark, options), feature_space, options.output, options.files
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Clean later reviews with the saved state and add those that the clean table lacks."""
    merging.merge_batch(_clean_batch(spark, options), options.origin, options.clean)


def export(spark: SparkSession, options: Namespace) -> None:
    """Write the clean table as CSV."""
    csv_files.write_csv(
        read_table(spark, options.clean), options.output, options.csv_files
    )


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and save a model on the clean table, and measure it on the held-out rows."""
    problem = PREDICTION_TASKS[options.predict]
    learner = LEARNERS[options.learner]
    if learner.classifies == (problem.label in NUMERIC_FEATURES):
        raise SettingError(
            f"The learner {learner.name} cannot predict {options.predict}."
        )
    split_df = training.mark_test_rows(read_table(spark, options.clean))
    labeled_df = problem.labeled(
        stage(select_existing_columns(split_df, problem.columns), "examples")
    )
    task = problem.task(_load_text_settings(spark, options))
    predictor = training.build_training_set(labeled_df, task).train(learner)
    predictor.save(spark, options.model)
    predictions = predictor.predict(training.get_test_rows(labeled_df))
    if learner.classifies:
        string_label_df = predictions.withColumn(
            problem.label, predictions[problem.label].cast("string")
        )
        return metrics.class_metrics(string_label_df, problem.label)
    return metrics.regression_errors(predictions, problem.label, predictor.labels.mean)


def score(spark: SparkSession, options: Namespace) -> None:
    """Add a saved model's predictions to a table of clean reviews."""
    predictions = Predictor.load(spark, options.model).predict(
        read_table(spark, options.clean)
    )
    write_table(predictions.drop("chances"), options.output)


def watch(spark: SparkSession, options: Namespace) -> None:
    """Append CSV exports to a staging table as they arrive in a folder, each file once."""
    file_stream = read_csv_file_stream(spark, options.input)
    stream_config = Schedule(options.checkpoint, options.interval)
    stage_exports(file_stream, options.output, stream_config).awaitTermination()


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the ready-made queries on a folder of Parquet tables."""
    query_fn = all_queries()[options.name]
    if "output_dir" in inspect.signature(query_fn).parameters:
        return query_fn(spark, options.data, output_dir=options.keep)
    return query_fn(spark, options.data)


_RAW_INPUT_OPTIONS = ("--input", "--format")
_FEATURE_OPTIONS = (
    "--model-ready",
    "--state",
    "--stop-words",
    "--files",
    "--sample-fraction",
)
COMMANDS = {
    preprocess: ("--input", "--clean", *_FEATURE_OPTIONS, "--synonyms", "--report"),
    validate: ("--input", "--report"),
    clean: (*_RAW_INPUT_OPTIONS, "--clean", "--state", "--synonyms", "--all-scripts"),
    featurize: ("--clean", *_FEATURE_OPTIONS),
    apply: (*_RAW_INPUT_OPTIONS, "--state", "--output", "--files"),
    merge: (*_RAW_INPUT_OPTIONS, "--state", "--clean", "--origin"),
    export: ("--clean", "--output", "--csv-files"),
    train: ("--clean", "--predict", "--learner", "--model", "--stop-words", "--report"),
    score: ("--clean", "--model", "--output"),
    watch: ("--input", "--output", "--checkpoint", "--interval"),
    query: ("name", "--data", "--keep", "--report"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_cli_session(
        f"cellarwork-{options.command}"
    )
    try:
        _validate_no_path_overlap(options)
        result = options.run(spark, options)
    except CellarworkError as error:
        log.error("%s", error)
        return 1
    if result is not None and options.report:
        write_table(result, options.report)
    elif result is not None:
        result.show(truncate=60)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("cellarwork", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, flags in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
    subparsers.choices["preprocess"].set_defaults(files=featurizing.FILES_BY_SIZE)
    return parser


def _validate_no_path_overlap(options: Namespace) -> None:
    """Reject identical or nested paths. Outputs are overwritten, so a typo could destroy data."""
    paths = {name: getattr(options, name, None) for name in PATH_OPTIONS}
    prefixes = {name: path.rstrip("/") + "/" for name, path in paths.items() if path}
    for outer, inner in permutations(prefixes, 2):
        if prefixes[inner].startswith(prefixes[outer]):
            raise SettingError(
                f"The {inner} path must not be, or lie inside, the {outer} path."
            )


def _read_raw_reviews(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, list[str] | None]:
    """Return the raw reviews and the deduplication sort columns (``None`` for ``review_id``)."""
    if options.format == "parquet":
        return read_table(spark, options.input), None
    exports.require_review_headers(spark, options.input)
    raw_df = exports.read_exports(spark, options.input)
    return raw_df, exports.get_source_order_columns(raw_df)


def _clean_batch(spark: SparkSession, options: Namespace) -> DataFrame:
    rules = cleaning.CleaningRules.load(spark, layout.cleaning_state(options.state))
    return rules.clean_batch(*_read_raw_reviews(spark, options))


def _load_synonyms(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.synonyms:
        return read_table(spark, options.synonyms)
    return dictionaries.default_synonyms(spark)


def _load_text_settings(spark: SparkSession, options: Namespace) -> TextSettings:
    if options.stop_words:
        return TextSettings(
            dictionaries.collect_stop_words(read_table(spark, options.stop_words))
        )
    return TextSettings(dictionaries.default_stop_words())

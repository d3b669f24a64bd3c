"""The command line: one subcommand for each job that runs on a schedule or as a service."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from jobledger.matching.enrich import AnswerSource
from jobledger.matching.fuzzy import DirectoryMatcher
from jobledger.matching.resolver import LiveMatcher, StoredAnswers, http_matcher
from jobledger.matching.responses import get_latest_answers
from jobledger.models import listing_matcher
from jobledger.plans import maintenance
from jobledger.plans.ingest import SITE_GUARD, ingest, spared_sites
from jobledger.plans.messages import backfill, serve_request
from jobledger.plans.publish import publish, publish_until_converged
from jobledger.plans.reconcile import reconcile, replay
from jobledger.plans.runs import (
    BY_URL_RULES,
    IDEMPOTENT_RULES,
    STANDARD_RULES,
    Rules,
    Run,
)
from jobledger.queries.catalogue import all_queries
from jobledger.schemas import JOBS, POSTEDJOBS
from jobledger.session import build_session
from jobledger.sources.files import write_parquet
from jobledger.sources.ledger import Ledger
from jobledger.sources.scratch import Scratch, releasing_scratch
from jobledger.sources.tables import (
    read_validated_table,
    read_snapshot,
    stream_messages,
)
from jobledger.streaming.crawls import start_reconciling_crawls
from jobledger.streaming.messages import reconcile_in_groups, start_reconciling
from jobledger.streaming.runner import StreamJob

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser
Report = dict[str, Any]

RULES = {
    "standard": STANDARD_RULES,
    "idempotent": IDEMPOTENT_RULES,
    "by-url": BY_URL_RULES,
}


def _read(spark: SparkSession, table: str, path: str) -> DataFrame:
    return read_validated_table(spark, path, table)


def _build_answer_source(
    spark: SparkSession, args: Arguments, scratch: Scratch
) -> AnswerSource | None:
    if args.responses:
        return scratch.keep(
            get_latest_answers(_read(spark, "match_responses", args.responses))
        )
    if args.listings:
        return DirectoryMatcher(_read(spark, "listings", args.listings))
    if args.matcher_url:
        return LiveMatcher(http_matcher(args.matcher_url), f"{args.ledger}/matcher")
    return StoredAnswers(args.lookup) if args.lookup else None


def _build_run(args: Arguments) -> Run:
    return Run(args.run_id, args.run_date)


def _build_rules(args: Arguments) -> Rules:
    return replace(
        RULES[args.rules],
        min_site_share=args.min_site_share,
        max_spared_runs=args.max_spared_runs,
    )


def _build_run_report(ledger: Ledger, args: Arguments) -> Report:
    run = ledger.recorded(args.run_id)
    return {
        **run.asDict(),
        "anything_inserted": bool(run.jobs_inserted or run.posted_inserted),
        "anything_modified": bool(run.jobs_modified or run.posted_modified),
        "spared_sites": spared_sites(ledger).count() if ledger.has(SITE_GUARD) else 0,
    }


def _status(spark: SparkSession, args: Arguments) -> Report:
    """Show the ledger's version and the size of its tables."""
    ledger = Ledger(spark, args.ledger)
    return {"version": ledger.version, **ledger.sizes()}


def _create(spark: SparkSession, args: Arguments) -> Report:
    """Start a ledger from existing Parquet tables."""
    paths = {JOBS: args.jobs, POSTEDJOBS: args.postedjobs}
    tables = {name: path for name, path in paths.items() if path}
    Ledger.create(spark, args.ledger, args.buckets, **tables)
    return _status(spark, args)


def _ingest(spark: SparkSession, args: Arguments) -> Report:
    """Apply a snapshot to the raw history."""
    snapshot = read_snapshot(spark, args.input)
    return _build_run_report(
        ingest(snapshot, args.ledger, _build_run(args), _build_rules(args)), args
    )


def _publish(spark: SparkSession, args: Arguments) -> Report:
    """Bring the published table in line with the raw history."""
    ledger = publish(
        spark, args.ledger, args.answers, _build_run(args), _build_rules(args)
    )
    return _build_run_report(ledger, args)


def _settle(spark: SparkSession, args: Arguments) -> Report:
    """Publish until nothing changes."""
    publish_until_converged(spark, args.ledger, args.answers, _build_run(args))
    return _status(spark, args)


def _reconcile(spark: SparkSession, args: Arguments) -> Report:
    """Ingest a snapshot and publish, in one commit."""
    snapshot = read_snapshot(spark, args.input)
    ledger = reconcile(
        snapshot, args.ledger, args.answers, _build_run(args), _build_rules(args)
    )
    return _build_run_report(ledger, args)


def _replay(spark: SparkSession, args: Arguments) -> Report:
    """Reconcile a backlog of daily crawls in date order."""
    replay(
        read_snapshot(spark, args.input), args.ledger, args.answers, _build_rules(args)
    )
    return _status(spark, args)


def _request(spark: SparkSession, args: Arguments) -> Report:
    """Serve one direct request."""
    payload = args.payload.read_text(encoding="utf-8") if args.payload else None
    reply = serve_request(spark, args.ledger, args.answers, args.request, payload)
    return reply.asDict()


def _backfill(spark: SparkSession, args: Arguments) -> Report:
    """Apply archived messages. Without a source of answers, only ingest them."""
    backfill(_read(spark, "bus_messages", args.input), args.ledger, args.answers)
    return _status(spark, args)


def _build_stream_job(args: Arguments) -> StreamJob:
    return StreamJob(args.ledger, args.checkpoint, args.interval)


def _read_message_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    options = dict(args.options)
    if args.files_per_batch:
        options["maxFilesPerTrigger"] = args.files_per_batch
    return stream_messages(spark, args.input, args.format, **options)


def _stream(spark: SparkSession, args: Arguments) -> Report:
    """Follow a source of messages, publishing after each. Without answers, only ingest."""
    start_reconciling(
        _read_message_stream(spark, args), _build_stream_job(args), args.answers
    ).awaitTermination()
    return _status(spark, args)


def _stream_grouped(spark: SparkSession, args: Arguments) -> Report:
    """Follow a source of messages, publishing once per micro-batch."""
    reconcile_in_groups(
        _read_message_stream(spark, args), _build_stream_job(args), args.answers
    )
    return _status(spark, args)


def _stream_crawls(spark: SparkSession, args: Arguments) -> Report:
    """Follow a folder of crawl files, reconciling each crawl once it is whole."""
    query = start_reconciling_crawls(
        spark,
        args.input,
        args.manifests,
        _build_stream_job(args),
        args.answers,
        args.files_per_batch,
    )
    query.awaitTermination()
    return _status(spark, args)


def _merge(spark: SparkSession, args: Arguments) -> Report:
    """Merge a JSON-lines dump into the raw history by id."""
    return _build_run_report(
        maintenance.merge(spark, args.ledger, args.dump, _build_run(args)), args
    )


def _repair(spark: SparkSession, args: Arguments) -> Report:
    """Expire old advert versions that were left active."""
    return _build_run_report(
        maintenance.repair(spark, args.ledger, _build_run(args)), args
    )


def _expire(spark: SparkSession, args: Arguments) -> Report:
    """Flag the published rows whose URL has vanished, publishing nothing."""
    return _build_run_report(
        maintenance.expire(spark, args.ledger, _build_run(args)), args
    )


def _refresh(spark: SparkSession, args: Arguments) -> Report:
    """Give active published rows the listing that the matcher names now."""
    return _build_run_report(
        maintenance.refresh(spark, args.ledger, args.answers, _build_run(args)), args
    )


def _retire(spark: SparkSession, args: Arguments) -> Report:
    """Take down all adverts of some websites, and publish other sites' copies in their place."""
    sites = spark.createDataFrame([(site,) for site in args.websites], "website STRING")
    return _build_run_report(
        maintenance.retire_sites(sites, args.ledger, args.answers, _build_run(args)),
        args,
    )


def _train_matcher(spark: SparkSession, args: Arguments) -> Report:
    """Learn a listing model from the matcher's log, and save it."""
    responses, listings = _read_matching_inputs(spark, args)
    evaluation = listing_matcher.train(responses, listings, args.model, Scratch(spark))
    return {"model": args.model, "held_out_accuracy": evaluation.accuracy}


def _predict_listings(spark: SparkSession, args: Arguments) -> Report:
    """Apply a saved listing model to the active employers that the matcher has not answered."""
    jobs = Ledger.existing(spark, args.ledger).unexpired(JOBS)
    result = listing_matcher.predict_unanswered(
        jobs, *_read_matching_inputs(spark, args), args.model
    )
    return {
        "rows": write_parquet(spark, result, args.output).count,
        "output": args.output,
    }


def _read_matching_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return _read(spark, "match_responses", args.call_log), _read(
        spark, "listings", args.directory
    )


def _compact(spark: SparkSession, args: Arguments) -> Report:
    """Move expired rows to the archive, and list the folders that are no longer in use."""
    ledger = Ledger(spark, args.ledger)
    for name in (JOBS, POSTEDJOBS):
        ledger.compact(name)
    ledger.commit()
    return {**_status(spark, args), "unused_folders": ledger.unused_folders()}


def _query(spark: SparkSession, args: Arguments) -> Report:
    """Run a named report or job on a folder of tables, and write its result as Parquet."""
    result = all_queries()[args.name](spark, args.data_dir)
    return {
        "rows": write_parquet(spark, result, args.output).count,
        "output": args.output,
    }


def _add_query_command(commands: Any) -> None:
    queries = all_queries()
    sub = commands.add_parser(
        "query",
        help=_query.__doc__,
        description=_query.__doc__,
        epilog="\n".join(
            f"{name}: {run.__doc__.splitlines()[0]}" for name, run in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    sub.set_defaults(action=_query)
    sub.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    sub.add_argument("data_dir", help="the folder that holds the input tables")
    sub.add_argument("output", help="a folder that does not exist yet")


def _input_options(parser: Parser) -> None:
    parser.add_argument("input", help="a Parquet file or folder")


def _run_options(parser: Parser) -> None:
    today = datetime.now(timezone.utc).date()
    parser.add_argument(
        "--run-id", required=True, help="a recorded id is not run again"
    )
    parser.add_argument("--run-date", type=date.fromisoformat, default=today)


def _rule_options(parser: Parser) -> None:
    parser.add_argument("--rules", choices=RULES, default="standard")
    parser.add_argument(
        "--min-site-share",
        type=float,
        default=0.0,
        help="expire nothing on a site that shrinks below this share of its active rows",
    )
    parser.add_argument(
        "--max-spared-runs",
        type=int,
        default=STANDARD_RULES.max_spared_runs,
        help="after so many short scrapes in a row, take the site to have shrunk",
    )


def _model_options(parser: Parser) -> None:
    parser.add_argument("model", help="the folder that holds the listing model")
    parser.add_argument(
        "--call-log", required=True, help="the Parquet log of matcher calls"
    )
    parser.add_argument(
        "--directory", required=True, help="the Parquet directory of employers"
    )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _source_options(parser: Parser) -> None:
    parser.add_argument(
        "input", nargs="?", help="the folder to follow, for a source of files"
    )
    parser.add_argument(
        "--format", default="parquet", help="parquet, json or any Spark source"
    )
    parser.add_argument(
        "--option",
        dest="options",
        action="append",
        type=_setting,
        default=[],
        metavar="KEY=VALUE",
        help="passed on to the source; may be repeated",
    )


def _stream_options(parser: Parser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its place"
    )
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, drain and stop"
    )
    parser.add_argument("--files-per-batch", type=int)


def _answer_options(parser: Parser, required: bool = True) -> None:
    source = parser.add_mutually_exclusive_group(required=required)
    source.add_argument(
        "--responses", help="take listings from this Parquet log of matcher calls"
    )
    source.add_argument(
        "--lookup", help="take listings from the lookup table at this location"
    )
    source.add_argument(
        "--listings", help="match against this Parquet directory of employers"
    )
    source.add_argument(
        "--matcher-url", help="ask the matching service at this address"
    )


def build_parser() -> Parser:
    """The parser for all subcommands."""
    parser = Parser("jobledger", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    optional_answers = partial(_answer_options, required=False)

    def command(
        action: Callable[..., Report],
        *options: Callable[[Parser], None],
        on_ledger: bool = True,
    ) -> Parser:
        name = action.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        if on_ledger:
            sub.add_argument("ledger", help="the folder that holds the ledger")
        for add_to in options:
            add_to(sub)
        return sub

    create = command(_create)
    create.add_argument("--jobs", help="the raw history")
    create.add_argument("--postedjobs", help="the published table")
    create.add_argument(
        "--buckets", type=int, help="folders per table; more suit larger tables"
    )
    command(_ingest, _input_options, _run_options, _rule_options)
    command(_publish, _run_options, _rule_options, _answer_options)
    command(_settle, _run_options, _answer_options)
    command(_reconcile, _input_options, _run_options, _rule_options, _answer_options)
    command(_replay, _input_options, _rule_options, _answer_options)
    request = command(_request, _answer_options)
    request.add_argument("request", help="the command, normally upsert")
    request.add_argument("--payload", type=Path, help="a file of column-oriented JSON")
    command(_backfill, _input_options, optional_answers)
    command(_stream, _source_options, _stream_options, optional_answers)
    command(_stream_grouped, _source_options, _stream_options, _answer_options)
    crawls = command(_stream_crawls, _input_options, _stream_options, _answer_options)
    crawls.add_argument(
        "--manifests", required=True, help="where whole crawls are announced"
    )
    command(_merge, _run_options).add_argument(
        "dump", help="a folder of JSON-lines files"
    )
    command(_repair, _run_options)
    command(_expire, _run_options)
    command(_refresh, _run_options, _answer_options)
    command(_retire, _run_options, _answer_options).add_argument("websites", nargs="+")
    command(_train_matcher, _model_options, on_ledger=False)
    command(_predict_listings, _model_options).add_argument(
        "output", help="a new folder"
    )
    command(_compact)
    command(_status)
    _add_query_command(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and print its report as a line of JSON."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with releasing_scratch():
        if "responses" in args:
            args.answers = _build_answer_source(spark, args, Scratch(spark))
        print(json.dumps(args.action(spark, args), default=str))

"""The command line: sync the film catalogue into a folder, and search what is stored there."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections import deque
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from reelindex.catalogue import COLLECTION_NAME, FILM_SEARCH_MAPPING, FILM_MODEL
from reelindex.operators.frames import create_literal_df
from reelindex.plans import all_jobs
from reelindex.schemas import CHANGE_RECORD_SCHEMA, SEARCH_REQUEST_SCHEMA, TABLE_SCHEMAS
from reelindex.search.acceptance import run_acceptance_checks
from reelindex.search.facets import FACET_SIZE, terms_facet
from reelindex.search.requests import REQUEST_KINDS, execute_requests
from reelindex.session import build_session
from reelindex.sources.base import Source
from reelindex.sources.jdbc import JdbcSource, build_partition_predicates
from reelindex.sources.parquet import ParquetSource
from reelindex.storage.bulk_files import (
    FILE_ACTION_SCHEMA,
    export_documents,
    read_actions,
)
from reelindex.storage.search_service import HttpTransport, SearchService
from reelindex.streaming.runner import read_parquet_stream
from reelindex.streaming.sync import sync_changes
from reelindex.sync.backfill import Backfill
from reelindex.sync.bulk import BulkTarget
from reelindex.sync.repair import write_repair_files
from reelindex.sync.service import ChangeConsumer, SyncService
from reelindex.sync.settings import SyncSettings
from reelindex.workspace import Workspace

MAX_DISPLAY_ROWS = 100


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and write or show the table that it gives."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelindex").setLevel(logging.INFO)
    result = options.command(build_session(options.master), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Run one cycle. The first one loads everything."""
    _create_sync_service(spark, options).run_cycle(options.feed)


def _poll(spark: SparkSession, options: Namespace) -> None:
    """Keep running cycles."""
    service = _create_sync_service(
        spark, options, pause=timedelta(seconds=options.pause_seconds)
    )
    deque(islice(service.poll(), options.cycles), maxlen=0)


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Work off a backlog in bounded cycles."""
    deque(
        _create_sync_service(spark, options).catch_up(
            timedelta(days=options.span_days)
        ),
        maxlen=0,
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Do the first load in steps that each save progress. Started again, it goes on where it stopped."""
    sizes = options.batch_size, options.batches_per_step
    deque(
        Backfill(
            _create_sync_service(spark, options), f"{options.store}/manifest", *sizes
        ).run(),
        maxlen=0,
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Write the bulk actions that bring a search service's copy into line with the source, deletions included."""
    reader = spark.read.schema(FILM_MODEL.schema)
    held = (
        reader.parquet(options.held)
        if options.held
        else _create_workspace(spark, options).documents()
    )
    service = SyncService(
        SyncSettings.in_folder(_create_source(spark, options), options.store)
    )
    write_repair_files(
        service, held, options.collection, options.files, options.chunk_size
    )


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Build the whole collection anew and switch to it, which also drops deleted films."""
    _create_sync_service(spark, options).rebuild()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Sync from files of change records as they arrive in a folder."""
    workspace = _create_workspace(spark, options)
    records = read_parquet_stream(spark, options.changes, CHANGE_RECORD_SCHEMA)
    job = sync_changes(
        records,
        _create_source(spark, options),
        workspace.collection,
        _create_followers(workspace, options),
    )
    checkpoint = f"{workspace.folder}/stream_progress"
    if options.until_drained:
        job.drain(checkpoint)
    else:
        job.start(checkpoint).awaitTermination()


def _status(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show each feed's cursor and how many changes wait behind it."""
    return (
        SyncService(
            SyncSettings.in_folder(_create_source(spark, options), options.store)
        )
        .backlog()
        .orderBy("feed")
    )


def _set_cursor(spark: SparkSession, options: Namespace) -> None:
    """Set a feed's cursor, to take over from another loader or to handle some changes again."""
    _create_workspace(spark, options).cursors.save({options.feed: options.time})


def _obsolete(spark: SparkSession, options: Namespace) -> None:
    """Print the folders of old versions that a retention job may remove, one to a line."""
    for folder in _create_workspace(spark, options).obsolete_folders():
        print(folder)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the stored collection as bulk files."""
    export_documents(
        _create_workspace(spark, options).documents(),
        options.collection,
        options.files,
        options.chunk_size,
    )


def _replay(spark: SparkSession, options: Namespace) -> None:
    """Apply bulk files to the stored collection, in name and line order."""
    BulkTarget.in_folder(spark, FILM_MODEL, options.store, FILE_ACTION_SCHEMA).apply(
        read_actions(spark, options.files)
    )


def _search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the first page of one search."""
    index, documents = _create_workspace(spark, options).searchable()
    clauses = [
        {"field_name": field, "query_text": text} for field, text in options.clause
    ]
    request = create_literal_df(
        spark,
        [(1, options.kind, options.field, options.text, clauses)],
        SEARCH_REQUEST_SCHEMA,
    )
    answer = execute_requests(index, documents, request, FILM_SEARCH_MAPPING)
    page = answer.select("total_hits", posexplode("top_ids").alias("place", "id")).join(
        documents, "id"
    )
    return page.selectExpr(
        "place + 1 AS rank", "id", "title", "imdb_rating", "total_hits"
    ).orderBy("rank")


def _answer(spark: SparkSession, options: Namespace) -> DataFrame:
    """Answer a Parquet table of saved requests."""
    requests = spark.read.schema(SEARCH_REQUEST_SCHEMA).parquet(options.requests)
    return execute_requests(
        *_create_workspace(spark, options).searchable(), requests, FILM_SEARCH_MAPPING
    )


def _facet(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the stored documents by the entries of a list."""
    return terms_facet(
        _create_workspace(spark, options).documents(), options.field, options.size
    )


def _check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the seven acceptance checks on the stored collection and index."""
    return run_acceptance_checks(
        *_create_workspace(spark, options).searchable(), options.word, options.actor
    )


def _rejected(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the documents that are still in quarantine, or that a search service refuses."""
    return _create_workspace(spark, options).rejected()


def _job(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the ready-made jobs on a folder of tables."""
    return all_jobs()[options.name](spark, options.data_dir)


def _create_workspace(spark: SparkSession, options: Namespace) -> Workspace:
    path = getattr(options, "stop_words", None)
    stop_words = (
        spark.read.schema(TABLE_SCHEMAS["stop_words"]).parquet(path) if path else None
    )
    return Workspace(spark, options.store, stop_words)


def _create_source(spark: SparkSession, options: Namespace) -> Source:
    if not options.source.startswith("jdbc:"):
        return ParquetSource(spark, options.source, untyped=options.untyped)
    login = {name: _get_env_option(f"jdbc-{name}") for name in ("user", "password")}
    properties = {name: value for name, value in login.items() if value}
    slices = build_partition_predicates(FILM_MODEL, options.connections)
    return JdbcSource(spark, options.source, options.namespace, properties, slices)


def _create_followers(workspace: Workspace, options: Namespace) -> list[ChangeConsumer]:
    followers = [workspace.index.follow] if options.index else []
    if options.service_url:
        service = SearchService(
            HttpTransport(options.service_url), options.collection, options.chunk_size
        )
        followers.append(workspace.publisher(service).follow)
    return followers


def _create_sync_service(
    spark: SparkSession, options: Namespace, **pacing: timedelta
) -> SyncService:
    overlap = timedelta(seconds=options.overlap_seconds)
    settings = SyncSettings.in_folder(
        _create_source(spark, options), options.store, overlap=overlap, **pacing
    )
    return SyncService(
        settings, _create_followers(_create_workspace(spark, options), options)
    )


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _get_env_option(option: str) -> str | None:
    return os.environ.get(_env_var_name(option))


def _env_var_name(option: str) -> str:
    return "REELINDEX_" + option.upper().replace("-", "_")


def _add_env_argument(
    parser: ArgumentParser,
    name: str,
    about: str,
    default: object = None,
    required: bool = False,
    **details,
) -> None:
    """An option that falls back on an environment variable."""
    default = _get_env_option(name) or default
    about = f"{about} [{_env_var_name(name)}]"
    parser.add_argument(
        f"--{name}",
        default=default,
        required=required and default is None,
        help=about,
        **details,
    )


def _build_parent_parsers() -> list[ArgumentParser]:
    store, sending, reading, output = (ArgumentParser(add_help=False) for _ in range(4))
    _add_env_argument(
        store,
        "store",
        "folder of the collection, cursors, quarantine and index",
        required=True,
    )
    _add_env_argument(
        sending,
        "collection",
        "the collection's name in the search service",
        COLLECTION_NAME,
    )
    _add_env_argument(
        sending, "chunk-size", "documents per bulk request or file", 500, type=int
    )
    _add_env_argument(
        reading, "source", "folder of Parquet tables, or a jdbc: address", required=True
    )
    _add_env_argument(reading, "namespace", "database schema of the tables", "content")
    _add_env_argument(
        reading, "connections", "parallel reads of each database table", 8, type=int
    )
    reading.add_argument(
        "--untyped",
        action="store_true",
        help="convert Parquet columns of other types, such as text",
    )
    syncing = ArgumentParser(add_help=False, parents=[reading])
    _add_env_argument(
        syncing,
        "overlap-seconds",
        "look this far behind each cursor for late commits",
        0.0,
        type=float,
    )
    _add_env_argument(
        syncing, "service-url", "also send the documents to this search service"
    )
    _add_env_argument(
        syncing,
        "stop-words",
        "Parquet table (word, lang) for a new index, in place of the standard lists",
    )
    syncing.add_argument(
        "--index", action="store_true", help="also keep the search index current"
    )
    output.add_argument(
        "--output",
        help=f"write the whole result here as Parquet instead of showing {MAX_DISPLAY_ROWS} rows",
    )
    return [store, sending, reading, syncing, output]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelindex", description=__doc__)
    _add_env_argument(
        parser,
        "master",
        "Spark master, such as local[8]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    store, sending, reading, syncing, output = _build_parent_parsers()

    def command(run: Callable, *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        about = inspect.getdoc(run)
        own = commands.add_parser(name, parents=shared, help=about, description=about)
        own.set_defaults(command=run)
        return own

    command(_sync, store, syncing, sending).add_argument(
        "--feed", action="append", choices=FILM_MODEL.feeds
    )
    poll = command(_poll, store, syncing, sending)
    _add_env_argument(
        poll,
        "pause-seconds",
        "rest between two polls",
        SyncSettings.pause.total_seconds(),
        type=float,
    )
    poll.add_argument("--cycles", type=int, help="stop after this many")
    command(_catch_up, store, syncing, sending).add_argument(
        "--span-days", type=float, default=7
    )
    backfill = command(_backfill, store, syncing, sending)
    backfill.add_argument(
        "--batch-size", type=int, default=500, help="changes in a batch"
    )
    backfill.add_argument(
        "--batches-per-step",
        type=int,
        default=2000,
        help="batches of each feed between two commits",
    )
    command(_rebuild, store, syncing, sending)
    repair = command(_repair, store, reading, sending)
    repair.add_argument("files", help="new folder for the bulk files")
    repair.add_argument(
        "--held",
        help="Parquet copy of what the service holds, if it isn't the stored collection",
    )
    stream = command(_stream, store, syncing, sending)
    stream.add_argument(
        "changes", help="folder in which Parquet files of change records arrive"
    )
    stream.add_argument(
        "--until-drained",
        action="store_true",
        help="stop when nothing more has arrived",
    )

    command(_status, store, reading, output)
    set_cursor = command(_set_cursor, store)
    set_cursor.add_argument("feed", choices=FILM_MODEL.feeds)
    set_cursor.add_argument(
        "time", type=_utc_time, help="in ISO format; UTC unless it has an offset"
    )
    command(_obsolete, store)

    command(_export, store, sending).add_argument(
        "files", help="folder for the bulk files"
    )
    command(_replay, store).add_argument("files", help="folder of the bulk files")

    search = command(_search, store, output)
    search.add_argument("text", nargs="?")
    search.add_argument("--kind", choices=REQUEST_KINDS, default="multi_match")
    search.add_argument(
        "--field", help="the field or nested list, for the kinds that name one"
    )
    search.add_argument(
        "--clause", nargs=2, action="append", default=[], metavar=("FIELD", "TEXT")
    )
    command(_answer, store, output).add_argument("requests")
    facet = command(_facet, store, output)
    facet.add_argument("field", nargs="?", default="genres_names")
    facet.add_argument("--size", type=int, default=FACET_SIZE)
    check = command(_check, store, output)
    check.add_argument(
        "--word", required=True, help="a word that the fuzzy search should find"
    )
    check.add_argument(
        "--actor", required=True, help="a name that the nested search should find"
    )
    command(_rejected, store, output)

    job = command(_job, output)
    job.add_argument(
        "name", choices=sorted(all_jobs()), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument("data_dir", help="folder with one <table>.parquet per table")
    return parser

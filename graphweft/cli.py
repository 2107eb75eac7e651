"""The command line: one command per job, and `query` for the ready-made queries."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from graphweft.jobs import graph_answers, logs, ontologies, recommendations, reports
from graphweft.jobs.view_graph import GraphStore
from graphweft.jobs.viewer_index import ViewerIndex
from graphweft.operators.views.charts import DEFAULT_PAGE_SIZE
from graphweft.operators.views.graph import filter_vertices
from graphweft.plans.frames import create_empty_table, create_names_table
from graphweft.plans.scratch import release_scratch
from graphweft.queries import catalog, inference, ontology, views
from graphweft.queries import logs as log_queries
from graphweft.queries import reports as report_queries
from graphweft.session import get_session
from graphweft.sources.rdfxml import read_document_files
from graphweft.sources.skipped import report_skipped_periodically
from graphweft.sources.tables import SCHEMAS, stream_table
from graphweft.streaming import logs as log_streams
from graphweft.streaming import reports as report_streams
from graphweft.streaming import views as view_streams
from graphweft.streaming.runner import DEFAULT_TRIGGER_SECONDS
from graphweft.vocabulary import MENU, PREFIXES, Namespace, Terms

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

QUERIES = {
    name: function
    for module in (report_queries, log_queries, views, ontology, catalog, inference)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith(("_", "read_"))
}

# Each streaming job over Parquet files, with the input table whose schema the files have.
STREAMS = {
    "views": (view_streams.ingest_views, "view_events"),
    "weekly-viewers": (view_streams.count_weekly_viewers, "view_events"),
    "object-status": (view_streams.track_status, "object_commands"),
    "alliance-attacks": (report_streams.count_attacks, "battle_report_lines"),
    "log-levels": (log_streams.count_levels, "server_log_lines"),
    "log-fragments": (log_streams.merge_fragments, "server_log_lines"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new session and remove its scratch tables afterwards."""
    args = build_parser().parse_args(argv)
    spark = get_session(f"graphweft {args.command}")
    try:
        run(spark, args)
    finally:
        release_scratch(spark)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command, then save its whole result or show the first rows."""
    result = args.run(spark, args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=100)


def count_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the lines of text files that contain each needle."""
    return reports.count_matching_lines(spark, args.input, args.needles)


def summarize_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load JSON battle reports into a table and list players, alliances and top attackers."""
    found = reports.summarize_report_files(spark, args.input, args.store)
    found.schema.orderBy("field_name").show(100)
    found.preview.show(reports.PREVIEW_ROWS)
    summary = found.summary
    return summary.orderBy(summary.section.desc(), "rank", "name")


def logs_to_json(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reassemble the records of log files and write them as JSON lines."""
    records = logs.log_files_to_json(spark, args.input, args.output)
    return records if args.save else logs.preview(records)


def stream_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Watch a folder for log files and append their records to a folder of JSON lines."""
    paths = (args.input, args.output, args.checkpoint)
    return log_streams.convert_log_files(spark, *paths, args.interval).wait()


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a stored table up to date from Parquet files that arrive in a folder."""
    start, table = STREAMS[args.job]
    arriving = stream_table(spark, args.input, table)
    job = start(arriving, args.store, args.checkpoint, args.interval)
    if args.interval is not None:
        report_skipped_periodically(spark, job.queries[0], args.input)
    return job.wait()


def load_graph(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a batch of view events, and of hide and show commands, into a stored graph."""
    store = GraphStore(spark, args.store)
    store.merge(
        _read_input_table(spark, args.views, "view_events"),
        _read_input_table(spark, args.commands, "object_commands"),
    )
    return store.read().vertices.groupBy("label").count()


def find_vertices(spark: SparkSession, args: Arguments) -> DataFrame:
    """Select the vertices of a stored graph by uid, label or id."""
    given = {"label": args.label, "entity_id": args.id}
    properties = {name: value for name, value in given.items() if value is not None}
    return filter_vertices(
        GraphStore(spark, args.store).vertices.read(), args.uid, **properties
    )


def clear_label(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy a stored graph without the objects of one label."""
    remaining = GraphStore(spark, args.store).read().without_label(args.label)
    return (
        GraphStore(spark, args.new_store)
        .write(remaining)
        .vertices.groupBy("label")
        .count()
    )


def recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer one "also viewed" request, or a table of them, from a stored graph."""
    graph = GraphStore(spark, args.store).read()
    if args.requests:
        requests = _read_input_table(spark, args.requests, "graph_requests")
        asked = requests.where("coalesce(request_kind, 'recommend') = 'recommend'")
        return recommendations.answer_requests(asked, graph.views, graph.hidden)
    label, object_id = args.seed
    page = (args.page_start, args.page_size, args.exclude)
    return recommendations.answer_request(
        graph.views, graph.hidden, label, int(object_id), *page
    )


def ask_graph(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer one request of any kind from a stored graph."""
    about = (
        args.object_id,
        args.user_id,
        args.dates,
        args.page_start,
        args.page_size,
        args.exclude,
        args.at,
    )
    return graph_answers.answer_request(
        GraphStore(spark, args.store), args.kind, args.label, *about
    )


def answer_requests(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a Parquet table of requests of all kinds from a stored graph."""
    requests = _read_input_table(spark, args.requests, "graph_requests")
    return graph_answers.answer_requests(GraphStore(spark, args.store), requests)


def index_viewers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build or refresh a stored graph's viewer bitmaps, and count the rows written."""
    index = ViewerIndex(GraphStore(spark, args.store))
    added = index.refresh()
    return (
        (index.compact() if args.compact else added)
        .groupBy("object_label", "sign")
        .count()
    )


def find_relatives(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the descendants or ancestors of classes from a stored inferred hierarchy."""
    lookups = _read_input_table(spark, args.lookups, "ontology_lookups").select(
        "lookup_kind", "term"
    )
    for kind in ("children", "parents"):
        lookups = lookups.union(
            create_names_table(spark, "term", *vars(args)[kind]).selectExpr(
                f"'{kind}'", "term"
            )
        )
    return ontologies.find_relatives(
        args.store, lookups, PREFIXES | dict(pair.split("=", 1) for pair in args.prefix)
    )


def load_ontology(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load RDF/XML documents into a triple table and quarantine the unreadable ones."""
    return ontologies.load_documents(_read_documents(spark, args), args.store)


def merge_ontology(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace each graph of a triple store by its latest readable document."""
    return ontologies.TripleStore(spark, args.store).merge(_read_documents(spark, args))


def refresh_hierarchy(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge RDF/XML documents into a triple store, update its inferred hierarchy, and list what changed."""
    shared = _read_input_table(spark, args.vocabulary, "core_triples")
    return ontologies.refresh_hierarchy(
        _read_documents(spark, args), shared, args.store
    )


def query_ontology(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load RDF/XML documents, reason, and answer the standard graph-pattern questions."""
    shared = _read_input_table(spark, args.vocabulary, "core_triples")
    return ontologies.run_graph_queries(
        _read_documents(spark, args), shared, args.store, _build_terms(args)
    )


def catalog_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load RDF/XML documents, reason, and answer the ten catalogue questions."""
    shared = _read_input_table(spark, args.vocabulary, "core_triples")
    return ontologies.run_catalog_report(
        _read_documents(spark, args), shared, args.store, _build_terms(args)
    )


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query over a folder of input tables."""
    return QUERIES[args.name](spark, args.data_dir, **dict(args.set))


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="graphweft", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(command: Command, *positional: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        sub = commands.add_parser(name, help=purpose, description=purpose)
        sub.set_defaults(run=command)
        for argument in positional:
            choices = {
                "job": STREAMS,
                "name": QUERIES,
                "kind": graph_answers.REQUEST_KINDS,
            }.get(argument)
            sub.add_argument(
                argument,
                choices=choices,
                metavar=argument,
                help=choices and ", ".join(choices),
            )
        sub.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        return sub

    add(count_lines, "input").add_argument("needles", nargs="*", default=["a", "b"])
    add(summarize_reports, "input", "store")
    add(logs_to_json, "input", "output")
    _add_trigger_args(add(stream_logs, "input", "output", "checkpoint"))
    _add_trigger_args(add(stream, "job", "input", "store", "checkpoint"))

    batch = add(load_graph, "store")
    batch.add_argument("--views", metavar="PATH", help="Parquet view events")
    batch.add_argument(
        "--commands", metavar="PATH", help="Parquet hide and show commands"
    )
    selection = add(find_vertices, "store")
    selection.add_argument("--uid", nargs="+")
    selection.add_argument("--label")
    selection.add_argument("--id", type=int)
    add(clear_label, "store", "new_store", "label")
    _add_request_args(add(recommend, "store"))
    _add_semantic_query_args(add(ask_graph, "store", "kind", "label"))
    add(answer_requests, "store", "requests")
    add(index_viewers, "store").add_argument(
        "--compact", action="store_true", help="fold all layers into one"
    )
    _add_lookup_args(add(find_relatives, "store"))

    for command in (
        load_ontology,
        merge_ontology,
        refresh_hierarchy,
        query_ontology,
        catalog_report,
    ):
        sub = add(command, "documents", "store")
        sub.add_argument(
            "--table",
            action="store_true",
            help="documents is a Parquet table, not files",
        )
        if command in (refresh_hierarchy, query_ontology, catalog_report):
            sub.add_argument(
                "--vocabulary",
                metavar="PATH",
                help="Parquet triples that the documents build on",
            )
        if command in (query_ontology, catalog_report):
            _add_term_args(sub)
    add(query, "name", "data_dir").add_argument(
        "--set",
        nargs="*",
        type=_query_argument,
        default=[],
        metavar="NAME=VALUE",
        help="further arguments of the query, such as k=5 or store_path=out/pages",
    )
    return parser


def _add_trigger_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_TRIGGER_SECONDS,
        help="seconds between batches",
    )
    parser.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=None,
        help="catch up and then stop",
    )


def _add_request_args(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--seed", nargs=2, metavar=("LABEL", "ID"), help="the object of one request"
    )
    source.add_argument(
        "--requests", metavar="PATH", help="a Parquet table of requests"
    )
    _add_pagination_args(parser)


def _add_semantic_query_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--object-id", type=int)
    parser.add_argument("--user-id", type=int)
    parser.add_argument("--dates", nargs="*", default=[], metavar="YYYY-MM-DD")
    parser.add_argument(
        "--at", type=_moment, help="a time in the week to count, by default now"
    )
    _add_pagination_args(parser)


def _add_lookup_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--lookups", metavar="PATH", help="a Parquet table of lookups")
    parser.add_argument("--children", nargs="*", default=[], metavar="TERM")
    parser.add_argument("--parents", nargs="*", default=[], metavar="TERM")
    parser.add_argument(
        "--prefix",
        nargs="*",
        default=[],
        metavar="NAME=IRI",
        help="prefixes of your own",
    )


def _add_pagination_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--page-start", type=int, default=0)
    parser.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)
    parser.add_argument("--exclude", type=int, nargs="*", default=[], metavar="ID")


def _add_term_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--namespace", default=MENU, help="the vocabulary's namespace")
    parser.add_argument(
        "--rename",
        nargs="*",
        default=[],
        metavar="TERM=NAME",
        help="such as hasComponent=hasIngredient",
    )


def _query_argument(text: str) -> tuple[str, Any]:
    """Read NAME=VALUE: a `cutoff` is an ISO time, by default in UTC, and other values are JSON or text."""
    name, value = text.split("=", 1)
    if name == "cutoff":
        return name, _moment(value)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.replace(tzinfo=moment.tzinfo or UTC)


def _read_input_table(spark: SparkSession, path: str | None, table: str) -> DataFrame:
    """Parquet files with the schema of an input table; no rows if there is no path."""
    return (
        spark.read.schema(SCHEMAS[table]).parquet(path)
        if path
        else create_empty_table(spark, SCHEMAS[table])
    )


def _read_documents(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.table:
        return _read_input_table(spark, args.documents, "ontology_docs")
    return read_document_files(spark, args.documents)


def _build_terms(args: Arguments) -> Terms:
    return Namespace(args.namespace).renaming(
        dict(pair.split("=", 1) for pair in args.rename)
    )

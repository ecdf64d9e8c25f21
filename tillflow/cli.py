"""Publish shop events, stream them into stored outputs, and report on them."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics.metrics import DEFAULT_TOP_N
from tillflow.events import SALES_LATENESS, SHOP_TYPES
from tillflow.maintenance.archives import (
    TARGET_FILE_BYTES,
    RetentionPolicy,
    compact,
    merge_new_events,
)
from tillflow.maintenance.erasure import erase_users
from tillflow.maintenance.superseded import SupersededFile, list_superseded_files
from tillflow.messages import ALL_TOPICS, valid_events
from tillflow.plans import catalog
from tillflow.session import build_session
from tillflow.sources.tables import SHOP_EVENT_SCHEMA
from tillflow.sources.topics import BrokerTopics, StoredTopics, Topics
from tillflow.storage.folder import Folder
from tillflow.storage.plain import PlainTable, read_snapshot
from tillflow.streaming.activity import SilentStores, UserSessions
from tillflow.streaming.application import SALES_FEED, ShopApplication
from tillflow.streaming.carts import AbandonedCarts, CartConversions, OpenCarts
from tillflow.streaming.console import ConsoleFeed
from tillflow.streaming.intake import Archiving, Deduplication, Quarantine
from tillflow.streaming.job import await_queries
from tillflow.streaming.metrics import ActiveUsers, ProductSalesPerMinute
from tillflow.streaming.publishing import start_publishing
from tillflow.streaming.rankings import TrendingProducts

_MEGABYTE = 1024 * 1024

# The jobs outside the main application that need nothing but the topics.
_JOBS = {
    kind.name: kind
    for kind in (
        AbandonedCarts,
        ActiveUsers,
        CartConversions,
        Deduplication,
        OpenCarts,
        ProductSalesPerMinute,
        Quarantine,
        SilentStores,
        TrendingProducts,
        UserSessions,
    )
}


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode a table of shop events and publish each to the topic for its type."""
    topics = _build_topics(spark, args)
    if args.follow:
        arriving = spark.readStream.schema(SHOP_EVENT_SCHEMA).parquet(args.events)
        await_queries(
            [
                start_publishing(
                    arriving, topics, args.follow, _get_trigger_interval(args)
                )
            ]
        )
    else:
        topics.publish(spark.read.schema(SHOP_EVENT_SCHEMA).parquet(args.events))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the main streaming application, resuming from the root's checkpoints."""
    extra_jobs = []
    if args.product_sales:
        extra_jobs.append(
            ProductSalesPerMinute(spark, args.root, lateness=SALES_LATENESS)
        )
    if args.conversions:
        extra_jobs.append(CartConversions(spark, args.root))
    console = None if args.quiet else SALES_FEED
    application = ShopApplication(
        spark, args.root, top_size=args.top, console=console, extra_jobs=extra_jobs
    )
    if args.once:
        application.run(_build_topics(spark, args))
    else:
        application.run_forever(_build_topics(spark, args), _get_trigger_interval(args))


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one further streaming job on its own, resuming from its checkpoint under the root."""
    await_queries(
        [
            _JOBS[args.name](spark, args.root).start(
                _build_topics(spark, args), _get_trigger_interval(args)
            )
        ]
    )


def tail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each new valid event on the console."""
    topics = _build_topics(spark, args)
    if isinstance(topics, StoredTopics) and args.offsets == "latest":
        topics = topics.from_latest()
    await_queries(
        [
            ConsoleFeed(args.name, args.limit).start(
                topics.events(), "append", _get_trigger_interval(args)
            )
        ]
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export the dashboard's four panels from the stored outputs."""
    for name, output in ShopApplication(spark, args.root).panel_jobs().items():
        print(name)
        panel = read_snapshot(output.read)
        _write_or_show(panel.orderBy(panel.columns[0]), args, name)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the events of stored messages that the archives lack."""
    events = valid_events(StoredTopics(spark, args.messages).read(), *SHOP_TYPES)
    merge_new_events(Archiving(spark, args.root).table, events)


def tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the main application's archives and fold its changelogs; it may keep running."""
    application = ShopApplication(spark, args.root)
    if args.keep_days is not None:
        last_expired = datetime.now(UTC).date() - timedelta(days=args.keep_days)
        RetentionPolicy(application.archiving.table).expire(last_expired)
    compact(application.archiving.table, args.file_mb * _MEGABYTE)
    for aggregate in application.changelogs:
        aggregate.fold()


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase accounts from the archives and the ticket changelog; list files left to delete."""
    application = ShopApplication(spark, args.root)
    accounts = spark.read.parquet(args.accounts)
    for output in (application.archiving, application.tickets):
        _print_deletable(erase_users(output.table, accounts))


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the replaced files under a root, which nothing needs any more."""
    root = Folder(spark, args.root)
    for name in root.names():
        _print_deletable(list_superseded_files(PlainTable(spark, (root / name).path)))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    query = catalog.discover_queries()[args.query]
    _write_or_show(
        query(spark, args.data, **_parse_query_options(query, args.options)),
        args,
        args.query,
    )


def list_queries() -> None:
    """List the ready-made queries with their options."""
    entries = []
    for name, query in catalog.discover_queries().items():
        options = "".join(f" [{option}=]" for option in catalog.get_option_types(query))
        entries.append(
            f"{name}{options}\n    {inspect.getdoc(query).splitlines()[0]}\n"
        )
    print("".join(entries), end="")


def _build_topics(spark: SparkSession, args: argparse.Namespace) -> Topics:
    if args.broker:
        return BrokerTopics(
            spark, args.broker, args.topics, args.offsets, args.batch_limit
        )
    if not (args.messages or args.root):
        raise SystemExit("name the topics with --broker, --messages or --root")
    path = args.messages or f"{args.root}/topics"
    return StoredTopics(spark, path, args.topics, args.batch_limit)


def _get_trigger_interval(args: argparse.Namespace) -> timedelta | None:
    return None if args.once else timedelta(seconds=args.every)


def _write_or_show(result: DataFrame, args: argparse.Namespace, name: str) -> None:
    if args.out:
        result.write.parquet(f"{args.out}/{name}")
    else:
        result.show(args.rows, truncate=False)


def _print_deletable(files: Sequence[SupersededFile]) -> None:
    for entry in files:
        if entry.may_be_deleted:
            print(entry.file.path)


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _parse_query_options(
    query: catalog.Query, assignments: Sequence[str]
) -> dict[str, object]:
    """Read ``name=value`` pairs by the types in the query's signature."""
    readers = {datetime: _instant, date: date.fromisoformat, int: int, bool: json.loads}
    known = catalog.get_option_types(query)
    options = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in known:
            raise SystemExit(
                f"{query.__name__} has no option {name!r}; it has {list(known)}"
            )
        options[name] = readers.get(known[name], str)(text)
    return options


def _build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(add_help=False)
    root.add_argument(
        "--root", required=True, help="the folder of all outputs and checkpoints"
    )

    topics = argparse.ArgumentParser(add_help=False)
    place = topics.add_mutually_exclusive_group()
    place.add_argument("--broker", metavar="HOST:PORT", help="Kafka bootstrap servers")
    place.add_argument(
        "--messages", metavar="PATH", help="stored messages (default: ROOT/topics)"
    )
    topics.add_argument(
        "--topics", default=ALL_TOPICS, help="comma-separated topics to read"
    )
    topics.add_argument(
        "--offsets",
        default="latest",
        help="where a tail or a new broker subscription starts",
    )
    topics.add_argument(
        "--batch-limit", type=int, help="most broker messages or files per batch"
    )

    pace = argparse.ArgumentParser(add_help=False)
    pace.add_argument(
        "--every", type=float, default=10, metavar="SECONDS", help="batch interval"
    )
    pace.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--out", metavar="PATH", help="write all rows as Parquet below this folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help=list_queries.__doc__)

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, parents=parents
        )
        added.set_defaults(action=action)
        return added

    publishing = command(publish, topics, pace)
    publishing.add_argument(
        "--events", required=True, help="a Parquet table of shop events"
    )
    publishing.add_argument("--root", help="publish to ROOT/topics")
    publishing.add_argument(
        "--follow",
        metavar="CHECKPOINT",
        help="keep publishing the files added to the table",
    )

    streaming = command(stream, root, topics, pace)
    streaming.add_argument(
        "--top", type=int, default=DEFAULT_TOP_N, help="size of the product ranking"
    )
    streaming.add_argument(
        "--product-sales", action="store_true", help="also store product sales"
    )
    streaming.add_argument(
        "--conversions", action="store_true", help="also store cart conversions"
    )
    streaming.add_argument(
        "--quiet", action="store_true", help="do not print changed minutes"
    )

    command(job, root, topics, pace).add_argument("name", choices=_JOBS)

    tailing = command(tail, topics, pace)
    tailing.add_argument("--root", help="read ROOT/topics")
    tailing.add_argument("--name", default="new events", help="the query's name")
    tailing.add_argument(
        "--limit", type=int, help="print at most so many events per batch"
    )

    command(dashboard, root, output)
    command(merge, root).add_argument(
        "--messages", required=True, help="stored messages"
    )
    command(erase, root).add_argument(
        "--accounts", required=True, help="a table of user_id"
    )
    command(superseded, root)

    tidying = command(tidy, root)
    tidying.add_argument(
        "--keep-days", type=int, help="keep older dates only as daily totals"
    )
    tidying.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES // _MEGABYTE,
        help="target file size",
    )

    running = command(run, output)
    running.add_argument("query", choices=catalog.discover_queries(), metavar="QUERY")
    running.add_argument("options", nargs="*", metavar="NAME=VALUE")
    running.add_argument("--data", required=True, help="the folder of the input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        list_queries()
    else:
        args.action(SparkSession.getActiveSession() or build_session(), args)

"""Command-line interface: `python -m orderlake <command> [--setting value ...]`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.plans import (
    evolution,
    incremental,
    loads,
    merges,
    promotion,
    refresh,
    repairs,
    reporting,
    training,
    validation,
)
from orderlake.queries import Query, all_queries
from orderlake.session import build_session
from orderlake.settings import Settings
from orderlake.storage.tables import write_table
from orderlake.streaming import tables, totals
from orderlake.streaming.runner import StreamJob, read_feed_stream, read_line_stream


def _order_lines(spark: SparkSession, settings: Settings) -> DataFrame:
    return read_line_stream(
        spark, settings.raw_json_lines_path, settings.files_per_batch
    )


def _order_feed(spark: SparkSession, settings: Settings) -> DataFrame:
    schema = settings.declared(schemas.ORDER_FEED)
    return read_feed_stream(
        spark, settings.order_feed_path, schema, settings.files_per_batch
    )


def _customer_feed(spark: SparkSession, settings: Settings) -> DataFrame:
    schema = settings.declared(schemas.CUSTOMER_FEED)
    return read_feed_stream(
        spark, settings.customer_feed_path, schema, settings.files_per_batch
    )


def _product_feed(spark: SparkSession, settings: Settings) -> DataFrame:
    schema = settings.declared(schemas.PRODUCT_FEED)
    return read_feed_stream(
        spark, settings.product_feed_path, schema, settings.files_per_batch
    )


def _make_stream_job(
    read_stream: Callable[[SparkSession, Settings], DataFrame], job: StreamJob
) -> Callable:
    return wraps(job)(
        lambda spark, settings: job(read_stream(spark, settings), settings)
    )


BATCH_JOBS = {
    "refresh": refresh.refresh_lake,
    "apply-feeds": refresh.apply_feeds,
    "load-orders": loads.load_orders,
    "load-order-files": loads.load_order_files,
    "load-order-lines": loads.load_order_lines,
    "load-customers": loads.load_customers,
    "load-products": loads.load_products,
    "load-inferred": loads.load_inferred,
    "load-new-orders": incremental.load_new_order_files,
    "load-evolving-orders": evolution.load_evolving_orders,
    "compact-orders": incremental.compact_orders,
    "reload-month": merges.reload_month,
    "list-rejects": loads.quarantine_order_rejects,
    "replay-repairs": repairs.replay_repairs,
    "validate-orders": validation.validate_orders,
    "merge-orders": merges.merge_order_feed,
    "merge-customers": merges.merge_customer_feed,
    "merge-products": merges.merge_product_feed,
    "restore-orders": merges.restore_orders,
    "rebuild-daily-totals": incremental.rebuild_daily_totals,
    "merge-orders-and-totals": incremental.merge_orders_and_totals,
    "metrics": reporting.publish_dashboard,
    "price-history": reporting.publish_price_history,
    "export-orders": reporting.export_orders,
    "train": training.train_classifier,
    "tune": training.tune_classifier,
    "promote": promotion.promote_model,
    "score": training.score_order_feed,
}

STREAM_JOBS = {
    "stream-order-lines": _make_stream_job(_order_lines, tables.ingest_order_lines),
    "stream-distinct-orders": _make_stream_job(_order_feed, tables.deduplicate_orders),
    "stream-large-orders": _make_stream_job(_order_feed, tables.emit_large_orders),
    "stream-scores": _make_stream_job(_order_feed, tables.score_orders),
    "stream-customers": _make_stream_job(_customer_feed, tables.merge_customers),
    "stream-products": _make_stream_job(_product_feed, tables.merge_products),
    "stream-daily-totals": totals.follow_orders_table,
    "stream-category-totals": _make_stream_job(
        _order_feed, totals.track_category_totals
    ),
    "stream-feed-monitor": _make_stream_job(_order_feed, totals.monitor_feed),
}


def _find_query(name: str) -> Query:
    try:
        return all_queries()[name.rpartition(".")[2]]
    except KeyError:
        raise argparse.ArgumentTypeError(
            f"there is no query {name}; see `orderlake list-queries`"
        ) from None


def _get_doc_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    for field in fields(Settings):
        settings_parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            metavar=field.type.__name__.upper(),
            help=f"default: ${field.name.upper()}, else {field.default!r}",
        )

    parser = argparse.ArgumentParser(prog="orderlake")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in (BATCH_JOBS | STREAM_JOBS).items():
        subparsers.add_parser(
            name,
            parents=[settings_parser],
            help=_get_doc_summary(job),
            description=job.__doc__,
        )

    subparsers.add_parser("list-queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a lake or a flat folder."
    )
    query_parser.add_argument(
        "query", type=_find_query, help="its name, such as daily_totals"
    )
    query_parser.add_argument(
        "data_dir", help="the root of a lake, or a flat folder of shop tables"
    )
    query_parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing its top"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    command = options.pop("command")
    if command == "list-queries":
        for name, query in all_queries().items():
            print(f"{name:32}{_get_doc_summary(query)}")
        return

    spark = build_session(f"orderlake {command}")
    if command in STREAM_JOBS:
        STREAM_JOBS[command](
            spark, Settings.from_environment(**options)
        ).awaitTermination()
    elif command in BATCH_JOBS:
        summary = BATCH_JOBS[command](spark, Settings.from_environment(**options))
        if summary is not None:
            summary.show()
    elif options["output"]:
        write_table(options["query"](spark, options["data_dir"]), options["output"])
    else:
        options["query"](spark, options["data_dir"]).show()

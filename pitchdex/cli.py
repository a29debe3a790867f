"""The command line: `python -m pitchdex <command>`, or `__main__.py` under spark-submit."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pitchdex.functions.urls import BASE_URL, FOOTBALL_TOPICS, Site
from pitchdex.index.store import IndexStore
from pitchdex.operators.crawl import CRAWL_BUDGET
from pitchdex.plans.crawl import Crawler
from pitchdex.plans.dumps import enrich_dump_files
from pitchdex.plans.end_to_end import crawl_to_index, update_index
from pitchdex.plans.indexing import (
    index_record_files,
    index_text_files,
    refresh_from_crawl,
)
from pitchdex.plans.pages import clean_page_files
from pitchdex.queries.catalog import all_queries
from pitchdex.search.hits import DEFAULT_TOP_K
from pitchdex.search.syntax import search_typed
from pitchdex.session import build_session
from pitchdex.sources.store import Store
from pitchdex.sources.tables import create_dataframe, read_table, read_texts


def _site_from_args(args: Namespace) -> Site:
    return Site(args.base_url, topics=args.topic or FOOTBALL_TOPICS)


def crawl(spark: SparkSession, args: Namespace) -> None:
    """Crawl the stored downloads from the start URLs, or go on where the last run stopped."""
    fetches = read_texts(spark, args.data_dir, "page_fetches")
    crawler = Crawler(fetches, Store(spark, args.out), _site_from_args(args))
    state = crawler.run(
        read_table(spark, args.data_dir, "start_urls"), args.budget, args.max_depth
    )
    print(f"{state.marks['n_visited']} pages visited")


def clean(spark: SparkSession, args: Namespace) -> None:
    """Reduce a crawl, or a folder of JSON page files, to paragraph text."""
    clean_page_files(args.pages, Store(spark, args.out))


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Clean and mine the pages of an XML dump that an index has URLs for."""
    docs = IndexStore(spark, args.index).open().docs
    enrich_dump_files(args.dump, docs, args.out, args.quarantine)


def load(spark: SparkSession, args: Namespace) -> None:
    """Add finished documents to an index: JSON lines, or with --arrays files of clean pages."""
    job = index_text_files if args.arrays else index_record_files
    job(args.folder, IndexStore(spark, args.index), args.quarantine)


def update(spark: SparkSession, args: Namespace) -> None:
    """Process a delivery of page files and dumps, and add it to an index."""
    target = IndexStore(spark, args.index)
    update_index(
        target,
        args.work,
        args.dump,
        args.pages,
        not args.hold_processed,
        _site_from_args(args),
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Make an index's pages those of a crawl: add new ones, replace changed, remove the rest."""
    actions = refresh_from_crawl(
        Store(spark, args.crawl), IndexStore(spark, args.index)
    )
    print(json.dumps(dict(actions.groupBy("action").count().collect()), sort_keys=True))


def build(spark: SparkSession, args: Namespace) -> None:
    """Crawl, clean, enrich and index into OUT/index. A rerun continues at the unfinished stage."""
    names = ("start_urls", "page_fetches", "wiki_pages")
    tables = (read_texts(spark, args.data_dir, name) for name in names)
    crawl_to_index(*tables, args.out, _site_from_args(args), args.budget)


def search(spark: SparkSession, args: Namespace) -> None:
    """Answer queries in the full syntax, one JSON line per hit. Rank 0 marks a syntax error."""
    requests = create_dataframe(spark, zip(args.texts), "query_text string")
    hits = search_typed(IndexStore(spark, args.index).open(), requests, k=args.hits)
    for hit in hits.orderBy("query_text", "rank").take(len(args.texts) * args.hits):
        print(json.dumps(hit.asDict(), ensure_ascii=False))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them as Parquet."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pitchdex")
    parser.add_argument(
        "--master", help="for example local[*]; leave out under spark-submit"
    )
    parser.add_argument("--base-url", default=BASE_URL, help="the address of the wiki")
    parser.add_argument(
        "--topic", action="append", help="follow links containing this; repeatable"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *paths: str) -> ArgumentParser:
        sub = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for path in paths:
            sub.add_argument(path)
        return sub

    crawling = command(crawl, "data_dir", "out")
    crawling.add_argument("--max-depth", type=int)
    for sub in (crawling, command(build, "data_dir", "out")):
        sub.add_argument(
            "--budget", type=int, default=CRAWL_BUDGET, help="in code points of HTML"
        )
    command(clean, "pages", "out")
    command(refresh, "crawl", "index")
    command(enrich, "dump", "index", "out", "quarantine")
    command(load, "folder", "index", "quarantine").add_argument(
        "--arrays", action="store_true"
    )

    updating = command(update, "index", "work")
    updating.add_argument("--dump", help="enrich this XML file or folder")
    updating.add_argument(
        "--pages", help="clean and add this crawl or folder of page files"
    )
    updating.add_argument(
        "--hold-processed", action="store_true", help="don't add the dump yet"
    )

    searching = command(search, "index")
    searching.add_argument("texts", nargs="+")
    searching.add_argument("--hits", type=int, default=DEFAULT_TOP_K)

    querying = command(query)
    querying.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    querying.add_argument("data_dir")
    querying.add_argument("--out")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("pitchdex").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(args.master), args)

"""Test link extraction, and iterative graph algorithms on worst cases: long chains and cycles."""

from pitchdex.operators.graph import connected_components
from pitchdex.operators.links import extract_links, resolve_links
from pitchdex.operators.redirects import resolve_redirects
from pitchdex.operators.traversal import breadth_first_search
from tests.brute.tables import group_by_key
from tests.helpers import assert_same_rows, create_input_df, collect_rows


def test_links_preserve_position_and_page_columns(spark):
    html = '<a href="/wiki/Talk:A">no</a> <a href="/wiki/FIFA_World_Cup#x">the <b>cup</b></a>'
    links = extract_links(
        create_input_df(spark, "page_fetches", [(7, "here", html), (8, "gone")])
    )
    assert collect_rows(
        resolve_links(links).select("fetch_id", "src", "pos", "anchor", "on_topic")
    ) == [(7, "here", 1, "the cup", True)]


def test_breadth_first_search_terminates_on_long_cycle(spark):
    def get_successors(frontier):
        return frontier.df.selectExpr("(id + 1) % 27 AS id")

    visited = breadth_first_search(
        spark.range(1, numPartitions=1), "id", get_successors
    )
    assert sorted(collect_rows(visited)) == [(n, n) for n in range(27)]


def test_each_long_chain_is_one_connected_component(spark):
    edges = spark.range(299).where("id != 99").selectExpr("id AS src", "id + 1 AS dst")
    components = group_by_key(
        sorted(collect_rows(connected_components(edges).df)), lambda row: row[1]
    )
    members = [[node for node, _ in component] for component in components.values()]
    assert members == [list(range(100)), list(range(100, 300))]


def test_long_redirect_chains_are_marked_resolved_broken_or_loop(spark):
    final_targets = {39: None, 59: "nowhere", 79: "70"}
    pages = [
        (n, 0, str(n), {"_title": final_targets.get(n, str(n + 1))}) for n in range(80)
    ]
    expected = [(n, str(n), "resolved", 39, "39", 39 - n) for n in range(39)]
    expected += [
        (n, str(n), "broken" if n < 60 else "loop", None, None, None)
        for n in range(40, 80)
    ]
    assert_same_rows(
        collect_rows(resolve_redirects(create_input_df(spark, "wiki_pages", pages))),
        expected,
    )

"""Test batch job output, recovery after interruption, and behaviour on reruns."""

import json

import pytest
from pyspark.sql.functions import spark_partition_id

from pitchdex import cli
from pitchdex.index.documents import to_documents
from pitchdex.index.postings import Index
from pitchdex.index.store import IndexStore
from pitchdex.plans import end_to_end
from pitchdex.plans.crawl import Crawler
from pitchdex.plans.dumps import enrich_dump_files, merge_versions
from pitchdex.plans.pages import clean_page_files
from pitchdex.sources import folders
from pitchdex.sources.dump_files import read_dump_files
from pitchdex.sources.tables import create_dataframe, read_table
from tests.awkward import BASE_URL
from tests.helpers import assert_same_rows, create_input_df, collect_rows

# Synthetic dump: one valid page, one with a malformed id, and one that is truncated.
DUMP = """<pages><page><title>Isla Verde</title><id>1</id><revision>
<timestamp>2024-03-01T10:00:00.000001Z</timestamp><text bytes="9">
    [[File:Team.jpg|thumb|The team]] '''Isla Verde''' plays [[Association football|football]].
    &lt;!-- History --&gt; Captain: [[Ana Núñez]].
</text></revision></page>
<page><title>Isla Verde</title><id>one</id></page>
<page><title>Isla Verde</title><id>3</id>"""


@pytest.fixture
def files(tmp_path):
    for name, body in {
        "dump/a.xml": DUMP,
        "pages/one.json": json.dumps(
            {"url": f"{BASE_URL}Isla_Verde", "content": "<p>Añejo island</p>"}
        ),
        "pages/bad.json": "{",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(body, encoding="utf-8")
    return tmp_path


def read_output_lines(output_dir):
    part_files = sorted(output_dir.rglob("part-*.json"))
    return [
        line
        for file in part_files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def cup(name):
    return f"{BASE_URL}{name}_FIFA_World_Cup"


@pytest.fixture
def site(spark):
    """Return start URLs and 200-character pages. Page X is missing. The visit order is A C B E D."""
    graph = {"A": "CXB", "B": "DE", "C": "EA", "D": "", "E": ""}
    pages = [
        (
            n,
            cup(name),
            "".join(f"<a href={cup(target)}>" for target in outlinks).ljust(200),
        )
        for n, (name, outlinks) in enumerate(graph.items())
    ]
    return create_input_df(spark, "start_urls", [(1, cup("A"))]), create_input_df(
        spark, "page_fetches", pages
    )


def names(df, order_by="url"):
    return "".join(
        row.url.removeprefix(BASE_URL)[0] for row in df.orderBy(order_by).collect()
    )


def test_crawl_resumes_after_budget_is_exhausted(site, store):
    start_urls, fetches = site
    crawler = Crawler(fetches, store)
    for budget, visited, failed, queued in [
        (0, "", "", "A"),
        (400, "AC", "", "XBE"),
        (1, "ACB", "X", "ED"),
        (None, "ACBED", "X", ""),
    ]:
        state = crawler.run(start_urls, budget)
        assert names(state.read("visited"), "visit_order") == visited
        assert names(state.read("failed")) == failed
        assert names(state.read("waiting"), "place") == queued
    assert names(state.read("pages")) == "ABCDE" and state.marks["n_visited"] == 5


def test_crawl_stops_at_max_depth(site, store):
    start_urls, fetches = site
    assert (
        names(Crawler(fetches, store).run(start_urls, max_depth=1).read("visited"))
        == "ABC"
    )


def test_pipeline_resumes_at_interrupted_stage(spark, site, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    wiki_pages = create_input_df(spark, "wiki_pages", [(7, 0, "B FIFA World Cup")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "index_corpus", interrupt)
        end_to_end.crawl_to_index(*site, wiki_pages, str(tmp_path))
    for completed_stage in ("Crawler", "clean_pages", "enrich"):
        monkeypatch.setattr(end_to_end, completed_stage, interrupt)
    assert (
        names(
            end_to_end.crawl_to_index(*site, wiki_pages, str(tmp_path)).docs, "doc_id"
        )
        == "ACBEDB"
    )


def test_rerunning_page_cleaning_overwrites_output(files, store):
    clean_page_files(str(files / "pages"), store)
    assert "Añejo island" in read_output_lines(files / "a store" / "clean_pages")[0]
    assert clean_page_files(str(files / "pages"), store).count() == 1
    assert collect_rows(store.latest().read("bad_pages")) == [
        ("bad.json", "bad_file", "{")
    ]


def test_enriched_dump_is_written_once_as_nested_json(spark, files):
    urls = create_dataframe(spark, [(f"{BASE_URL}Isla_Verde#top",)], "url string")
    args = str(files / "dump"), urls, str(files / "out"), str(files / "bad")
    enrich_dump_files(*args)
    (page,) = map(json.loads, read_output_lines(files / "out"))
    assert page["clean_content"] == "Isla Verde plays football. Captain: Ana Núñez."
    assert (
        page["revision"]["text"]["_bytes"] == 9
        and ".000001" in page["revision"]["timestamp"]
    )
    assert sorted(page["extracted_details"].values()) == [[]] * 6 + [["Ana Núñez"]]
    assert [
        json.loads(line)["raw"] for line in read_output_lines(files / "bad")
    ] == DUMP.split("\n")[-2:]
    with pytest.raises(FileExistsError):
        enrich_dump_files(*args)


def test_large_dump_is_split_across_partitions(spark, tmp_path, monkeypatch):
    records = [f"<entry><title>é{n}</title><id>{n}</id></entry>\n" for n in range(300)]
    truncated = "<entry><title>x</title><id>1</id>"
    (tmp_path / "big.xml").write_text(
        "<all>" + "".join(records) + truncated, encoding="utf-8"
    )
    monkeypatch.setattr(folders, "RANGE_BYTES", 2000)
    pages = read_dump_files(spark, str(tmp_path), "entry")
    rows = collect_rows(pages.select("status", "id", "title", spark_partition_id()))
    expected = [("ok", n, f"é{n}") for n in range(300)] + [("bad", None, None)]
    assert_same_rows([row[:3] for row in rows], expected)
    assert len({row[3] for row in rows}) > 5


def test_merging_edits_is_independent_of_batching(spark, load_tables, store):
    edits = read_table(spark, load_tables("awkward").folder, "wiki_edits")
    merge_versions(edits.where("edit_id > 30"), store)
    incremental_rows = collect_rows(merge_versions(edits.where("edit_id <= 40"), store))
    assert_same_rows(collect_rows(merge_versions(edits, store)), incremental_rows)


def test_index_upsert_and_delete_are_idempotent(spark, tmp_path):
    def create_documents_df(*rows):
        return to_documents(create_input_df(spark, "corpus_docs", rows))

    index_store = IndexStore(spark, tmp_path)
    index_store.upsert(
        create_documents_df((1, "a", "old cup"), (2, "b", "cup", {"title": ["gone"]}))
    )
    for _ in range(2):
        index_store.upsert(create_documents_df((3, "a", "new cup"), (4, None, "cups")))
        index = index_store.delete_urls(create_dataframe(spark, [("b",)], "url string"))
    assert sorted(collect_rows(index.docs.select("doc_id"))) == [(3,), (4,)]
    assert sorted(row.term for row in index.postings.collect()) == [
        "a",
        "cup",
        "cup",
        "new",
    ]
    recomputed = Index.over(index.docs, index.postings)
    assert_same_rows(
        collect_rows(index.term_stats), collect_rows(recomputed.term_stats)
    )
    assert_same_rows(
        collect_rows(index.field_stats), collect_rows(recomputed.field_stats)
    )


def test_cli_runs_each_stage_once(spark, files, capsys):
    index_path = str(files / "index")
    update_args = ["update", index_path, str(files / "work")]
    pages_args = ["--pages", str(files / "pages")]
    dump_args = ["--dump", str(files / "dump" / "a.xml")]
    cli.main(update_args + pages_args)
    cli.main([*update_args, *dump_args, "--hold-processed"])
    assert IndexStore(spark, index_path).open().docs.count() == 1
    cli.main(update_args)
    cli.main(update_args + pages_args + dump_args)
    cli.main(["load", str(files / "pages"), index_path, str(files / "bad"), "--arrays"])
    cli.main(["search", index_path, "team_captains:núñez OR añejo"])
    hits = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert sorted((hit["doc_id"], hit["snippet"][:10]) for hit in hits)[:2] == [
        (1, "Añejo isla"),
        (2, "Isla Verde"),
    ]
    assert [hit["rank"] for hit in hits] == [1, 2, 3]


def test_index_sync_is_incremental_and_idempotent(spark, tmp_path):
    def synchronise(**content_by_url):
        docs = to_documents(
            create_dataframe(
                spark, content_by_url.items(), "url string, content string"
            )
        )
        return dict(index_store.synchronise(docs, "page").collect())

    index_store = IndexStore(spark, str(tmp_path))
    synchronise(a="cup", b="team", c="final")
    doc_ids = dict(index_store.open().docs.select("url", "doc_id").collect())
    actions = synchronise(a="cup", b="goal", d="cup")
    assert actions == {"a": "kept", "b": "replaced", "c": "removed", "d": "added"}
    index = index_store.open()
    assert index.docs.where("url = 'a'").first().doc_id == doc_ids["a"]
    terms = index.term_stats.where("field = 'content'").select("term", "df")
    assert (
        dict(terms.collect()) == {"cup": 2, "goal": 1} and index.postings.count() == 6
    )
    assert set(synchronise(a="cup", b="goal", d="cup").values()) == {"kept"}
    assert index_store.store.latest().number == 2

"""Test that file readers accept and reject the same corrupted input as Python's strict parsers."""

import gzip
import random

import pytest
from pyarrow.fs import LocalFileSystem

from pitchdex.queries import files
from pitchdex.sources import folders
from pitchdex.sources.dump_files import read_dump_files
from pitchdex.sources.page_files import read_page_files
from pitchdex.sources.record_files import read_record_files
from tests.brute import files as brute
from tests.helpers import assert_same_rows, collect_rows, write_tables

# Synthetic records and the fuzz tokens used to corrupt them.
PAGE_JSON = '[{"url": "a", "content": "b"}, {"url": 3}]'
RECORD_JSON = (
    '{"url": "a", "extracted_details": {"k": ["x", null], "m": "[]", "k": ["y"]}}'
)
JSON_FUZZ_TOKENS = [*"\"'\\,:{}[] \t\x00", "null", "\\u00e9", "/*c*/"]
DUMP_PAGE = '<page><title>A</title><id>1</id><revision><text bytes="1">c</text></revision></page>'
XML_FUZZ_TOKENS = [
    *'<>&" \x01\ufffe',
    "&amp;",
    "&x;",
    "<!--c-->",
    "<![CDATA[z]]>",
    "]]>",
    "<page>",
]


def damaged(text, fuzz_tokens, count):
    rng = random.Random(1)
    for _ in range(count):
        offset = rng.randint(0, len(text))
        yield text[:offset] + rng.choice(["", *fuzz_tokens]) + text[
            offset + rng.choice([0, 0, 1]) :
        ]


@pytest.mark.parametrize(
    ("table", "bodies"),
    {
        "page_files": list(damaged(PAGE_JSON, JSON_FUZZ_TOKENS, 400)),
        "record_files": ["\n".join(damaged(RECORD_JSON, JSON_FUZZ_TOKENS, 4000))],
        "dump_files": ["\n".join(damaged(DUMP_PAGE, XML_FUZZ_TOKENS, 4000))],
    }.items(),
)
def test_readers_match_reference_on_corrupt_files(spark, tmp_path, table, bodies):
    tables = write_tables(
        tmp_path, **{table: [(f"{n}.json", body) for n, body in enumerate(bodies)]}
    )
    reader = getattr(files, f"read_{table}")
    reference_reader = getattr(brute, f"read_{table}")
    assert_same_rows(
        collect_rows(reader(spark, tables.folder)), reference_reader(tables)
    )


def make_dump_page(title="A", at="2024-03-01", text=""):
    revision = f"<revision><timestamp>{at}</timestamp><text>{text}</text></revision>"
    return f"<page><title>{title}</title><id>1</id>{revision}</page>"


TIMESTAMP_STRINGS = "20240301T101010Z 2024-03-01T10:10:10,5Z 20240301T1010+0530 2024-03-01T10-03 2024-0301"
EDGE_CASE_BODIES = {
    "page_files": '[{"url": 1.50, "content": "2.50 \\" 1e3"}, {"url": -1E3, "content": 7}]',
    "record_files": '{"extracted_details": {"k": ["a", 1.50], "o": {"x": 1, "x": 2}, "s": "[1]"'
    ', "o": null}}',
    "dump_files": make_dump_page("A<b>x</b>C", text="see &lt;http://x.org/page> here")
    + "".join(make_dump_page(at=timestamp) for timestamp in TIMESTAMP_STRINGS.split()),
}


@pytest.mark.parametrize("table", EDGE_CASE_BODIES)
def test_readers_handle_edge_case_file_names_and_values(spark, tmp_path, table):
    file_names = [
        "я" * 300 + ".json",
        "old",
        "old/b.json",
        "b.json.gz",
        "b.json._COPYING_",
        "../_.json",
    ]
    tables = write_tables(
        tmp_path, **{table: [(name, EDGE_CASE_BODIES[table]) for name in file_names]}
    )
    reader = getattr(files, f"read_{table}")
    reference_reader = getattr(brute, f"read_{table}")
    assert_same_rows(
        collect_rows(reader(spark, tables.folder)), reference_reader(tables)
    )


def test_hidden_empty_and_corrupt_files_produce_rows(spark, tmp_path):
    def write_and_read_statuses(reader, folder, **bodies):
        (tmp_path / folder).mkdir()
        for name, body in bodies.items():
            (tmp_path / folder / name).write_bytes(body)
        return sorted(
            collect_rows(
                reader(spark, str(tmp_path / folder)).select("file_name", "status")
            )
        )

    page = b'{"url": "a", "content": "b"}'
    compressed = gzip.compress(page)
    hidden = {".a.json": page, "_b.json": page}
    assert write_and_read_statuses(read_record_files, "records", **hidden) == [
        (name, "ok") for name in hidden
    ]
    bodies = {
        "_b": page,
        "c": b"",
        "d.gz": compressed,
        "e.gz": compressed[:-9],
        "f.bz2": page,
    }
    expected = ["ok", "bad_file", "ok", "bad_file", "bad_file"]
    assert write_and_read_statuses(read_page_files, "pages", **bodies) == list(
        zip(bodies, expected)
    )
    truncated = gzip.compress((make_dump_page() * 3).encode(), 0)[:-40]
    actual = write_and_read_statuses(
        read_dump_files, "dumps", **{"a.xml.gz": truncated}
    )
    assert [status for _, status in actual] == ["bad", "ok", "ok"]


def test_records_are_independent_of_split_size(tmp_path):
    records = [
        b"</p>",
        b"a</p>",
        b"</</p>",
        b"a longer one</p>",
        b"</p>",
        b"cut off</p",
    ]
    path = tmp_path / "file"
    file_size = path.write_bytes(b"".join(records))
    for split_size in range(1, file_size + 2):
        splits = (
            folders._read_split_records(
                LocalFileSystem(), str(path), start, start + split_size, b"</p>"
            )
            for start in range(0, file_size + 1, split_size)
        )
        assert [record for split in splits for record in split] == records

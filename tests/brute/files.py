"""Reference file readers built on the standard library's JSON and XML parsers."""

import json
import re
from datetime import datetime, timezone
from xml.etree import ElementTree

from tests.brute import text


def _try_parse_json(body):
    try:
        return json.loads(body, parse_float=str)
    except ValueError:
        return None


def _as_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def read_page_files(tables):
    for file in tables.page_files:
        parsed = _try_parse_json(file.body)
        records = parsed if isinstance(parsed, list) else [parsed]
        if not all(isinstance(record, dict) for record in records):
            yield file.file_name, "bad_file", None, None
            continue
        for record in records:
            values = [_as_text(record.get(key)) for key in ("url", "content")]
            yield file.file_name, "bad_record" if None in values else "ok", *values


def clean_page_files(tables):
    for file_name, status, url, content in read_page_files(tables):
        if status == "ok":
            yield file_name, url, text.paragraphs(content)


def _parse_dump_record(record):
    page = ElementTree.fromstring(record)

    def parse_int(value):
        return None if value is None else int(value)

    def get_attribute(path, name):
        return None if page.find(path) is None else page.find(path).get(name)

    def get_element_text(path):
        return None if page.find(path) is None else "".join(page.find(path).itertext())

    paths = ("id", "ns", "revision/id", "revision/parentid", "revision/contributor/id")
    page_id, ns, revision_id, *_ = [parse_int(page.findtext(path)) for path in paths]
    if page_id is None or page.find("title") is None:
        raise ValueError("incomplete page")
    if (timestamp := page.findtext("revision/timestamp")) is not None:
        timestamp = datetime.fromisoformat(timestamp)
        timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    return (
        *(
            page_id,
            ns,
            get_element_text("title"),
            get_attribute("redirect", "title"),
            revision_id,
            timestamp,
        ),
        get_element_text("revision/contributor/username"),
        page.find("revision/minor") is not None,
        get_element_text("revision/text") or None,
        parse_int(get_attribute("revision/text", "bytes")),
    )


def read_dump_files(tables):
    for file in tables.dump_files:
        for record in re.findall(r"(?s)<page>.*?(?:</page>|\Z)", file.body):
            try:
                yield file.file_name, "ok", *_parse_dump_record(record)
            except (ValueError, ElementTree.ParseError):
                yield file.file_name, "bad", *[None] * 10


def enrich_dump_files(tables):
    slugs = {text.slug(doc.url) for doc in tables.corpus_docs}
    for (
        file_name,
        status,
        page_id,
        _,
        title,
        _,
        revision_id,
        *_,
        body,
        _,
    ) in read_dump_files(tables):
        if status == "ok" and title.replace(" ", "_") in slugs:
            clean_text = text.plain(text.unwrap_body(body))
            yield file_name, page_id, title, revision_id, clean_text, *text.facts(
                clean_text
            ).values()


def _flatten_to_text(value):
    items = value if isinstance(value, list) else [value]
    return ", ".join(_as_text(item) for item in items if item is not None)


def read_record_files(tables):
    for file in tables.record_files:
        if not file.file_name.endswith(".json") or "/" in file.file_name:
            continue
        for record in map(_try_parse_json, filter(str.strip, file.body.split("\n"))):
            if not isinstance(record, dict):
                yield file.file_name, "bad", None, None, None, None
                continue
            url, details = _as_text(record.get("url")), record.get("extracted_details")
            details = details if isinstance(details, dict) else {}
            field_names = sorted(set(details) - {"url", "content"})
            yield (
                *(file.file_name, "ok", "empty" if url is None else url),
                _as_text(record.get("content")) or "",
                *(
                    field_names,
                    [_flatten_to_text(details[name]) for name in field_names],
                ),
            )

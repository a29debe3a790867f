"""Load a directory of Parquet input tables as lists of Python rows."""

from collections import defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq

DEDUP_KEYS = {
    "page_fetches": "fetch_id",
    "wiki_edits": "edit_id",
    "search_log": "request_id",
}


class Tables:
    """Expose each table as a lazily loaded attribute, deduplicating those in DEDUP_KEYS."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        if name in DEDUP_KEYS:
            rows = {row[DEDUP_KEYS[name]]: row for row in rows}.values()
        setattr(self, name, [SimpleNamespace(**row) for row in rows])
        return getattr(self, name)


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def get_nested(value, *path):
    """Return the value at a path in nested dictionaries, or None if any level is None."""
    for key in path:
        value = None if value is None else value[key]
    return value

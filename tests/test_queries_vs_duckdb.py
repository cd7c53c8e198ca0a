"""Every job with a DuckDB statement gives the same rows as the statement,
on the small copy of the tables that holds NULLs, repeated rows and hot keys."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from keyfold.plans import feed, grid, ingest, lines, numbers, pairs, streams, suite, words

MODULES = (numbers, suite, grid, pairs, feed, words, lines, ingest, streams)
# Jobs whose output is too large to compare row by row here; they are
# checked by count and by aggregate in test_grid.py.
SKIP = {"grid_range_rows"}


def _cases():
    for module in MODULES:
        for name in sorted(vars(module)):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            fn = getattr(module, name[:-4].lower(), None)
            if fn is not None and fn.__name__ not in SKIP:
                yield pytest.param(fn, getattr(module, name), id=fn.__name__)


@pytest.mark.parametrize("fn, sql", list(_cases()))
def test_matches_duckdb_on_odd_tables(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), duck(odd_dir), sql)

"""Every report with expected-result SQL must match it on the small and the irregular tables.

Expected-result SQL lives next to each report as a constant named after it
(``<REPORT>_SQL``); the report is the module function of the same name.
"""

import importlib
import os
import pkgutil

import pytest

import rxmart.jobs
from tests.compare import assert_same


def _cases():
    cases = {}
    for info in pkgutil.iter_modules(rxmart.jobs.__path__):
        mod = importlib.import_module(f"rxmart.jobs.{info.name}")
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(mod, name, None)
                if callable(fn):
                    cases[name] = (fn, value)
    return cases


CASES = _cases()
ONLY = [q for q in os.environ.get("RXMART_ONLY", "").split(",") if q]


@pytest.mark.parametrize("name", sorted(n for n in CASES if not ONLY or n in ONLY))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    fn, sql = CASES[name]
    assert_same(fn(spark, root), root, sql)

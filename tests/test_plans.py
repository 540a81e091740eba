"""Plan shape: filters reach the scan and each page is parsed by one Python evaluation."""

import contextlib
import io

from conftest import tables
from docharvest.plans import libraries


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_library_sections_parse_once_and_push_filters(spark):
    plan = plan_of(libraries.library_sections(spark, tables("sf0.001")))
    assert plan.count("ArrowEvalPython") == 2  # the operator and its details entry
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(status,200)" in line and "EqualTo(kind,runtime_page)" in line for line in pushed)

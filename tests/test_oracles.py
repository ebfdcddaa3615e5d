"""Every query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from compare import diff, duck
from fleetlens.plans import catalog
from fleetlens.plans.oracles import ORACLES


@pytest.fixture(scope="module")
def conns(odd, sf0001):
    return {"odd": (odd, duck(odd)), "sf0.001": (sf0001, duck(sf0001))}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, conns, folder, name):
    data_dir, con = conns[folder]
    df = getattr(catalog, name)(spark, data_dir)
    spark_only, duck_only = diff(df, con, ORACLES[name])
    assert not spark_only and not duck_only, (list(spark_only.items())[:3], list(duck_only.items())[:3])

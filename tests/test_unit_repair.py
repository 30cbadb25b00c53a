"""Test the repair of unit names and locations in the stored Silver and Gold tables."""

import pytest

from hydrolake.plans.gold import daily_kpis, rebuild_gold
from hydrolake.plans.unit_repair import repair_units, with_registry_locations
from hydrolake.schema import OPERATING_UNITS_SCHEMA
from hydrolake.sources.frames import create_small_df
from tests.builders import RUN_TIME, make_silver_df, make_silver_row
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.faults import stopping_at

NORTE = ("ETA-Norte", "Ermo", "VA")
NORTE_UPPERCASE = ("ETA-NORTE", "Vau", "OB")
SUL = ("ETE-Sul", "Foz", "")
# Each case is (stored location, expected location after repair, expected outcome).
CASES = [
    (NORTE, NORTE, "unchanged"),
    (("ETA-Norte", None, "XX"), NORTE, "repaired"),
    (("ETA-Norte", None, "XX"), NORTE, "repaired"),
    ((" eta-norte ", "Ermo", "VA"), NORTE_UPPERCASE, "repaired"),
    (("ETE-Sul", "Foz", None), ("ETE-Sul", "Foz", None), "unchanged"),
    (("ETÁ-Norte", "Ermo", "LT"), ("ETÁ-Norte", "Ermo", "LT"), "unlisted"),
    ((None, "Ermo", "LT"), (None, "Ermo", "LT"), "unlisted"),
]


@pytest.fixture
def units(spark, silver, gold):
    rows = [
        make_silver_row(**dict(zip(OPERATING_UNITS_SCHEMA.names, location)))
        for location, _, _ in CASES
    ]
    silver.append(make_silver_df(spark, rows))
    rebuild_gold(spark, silver.path, gold.path, RUN_TIME)
    return create_small_df(spark, [NORTE, NORTE_UPPERCASE, SUL], OPERATING_UNITS_SCHEMA)


def assert_repaired(silver, gold):
    assert_rows_equal(
        silver.read().select(*OPERATING_UNITS_SCHEMA.names),
        [location for _, location, _ in CASES],
    )
    assert_tables_equal(
        gold.read().drop("data_processamento_gold"), daily_kpis(silver.read())
    )


def test_repair_prefers_exact_name_match_and_is_idempotent(silver, gold, units):
    resolved_df = with_registry_locations(silver.read(), units).select(
        *OPERATING_UNITS_SCHEMA.names, "outcome"
    )
    assert_rows_equal(
        resolved_df, [(*location, outcome) for _, location, outcome in CASES]
    )
    unaffected_files = {path for path in silver.files() if "estado=LT" in path}

    assert [repair_units(silver, gold, units, RUN_TIME) for _ in range(2)] == [3, 0]
    assert_repaired(silver, gold)
    assert unaffected_files < silver.files()


@pytest.mark.parametrize("step", ["rewrite", "_overwrite_with_nothing"])
def test_interrupted_repair_completes_on_rerun(silver, gold, units, step):
    with stopping_at(step, silver.path):
        repair_units(silver, gold, units, RUN_TIME)
    assert silver.read().count() == len(CASES)

    repair_units(silver, gold, units, RUN_TIME)
    assert_repaired(silver, gold)

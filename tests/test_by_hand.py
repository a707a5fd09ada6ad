"""Check the analytical queries against hand-calculated results for a synthetic chain of five stores."""

from datetime import date, timedelta

import pytest

from staffgauge.cli import get_builtin_queries
from staffgauge.session import map_concurrently
from tests.support import assert_same_rows, collect_rows, write_exports

OCTOBER_31 = date(2025, 10, 31)
DECEMBER_31 = date(2025, 12, 31)
NOVEMBER = date(2025, 11, 1)
DECEMBER = date(2025, 12, 1)
MARCH_31 = date(2026, 3, 31)


def jan(day: int) -> date:
    return date(2026, 1, day)


def feb(day: int) -> date:
    return date(2026, 2, day)


EXPORTS = {
    # December has no budget sheet, January has two, and two stores share the name Gama.
    "raw_store_budget": [
        (1, "NOVIEMBRE_25", "50A01", "Alfa", "3"),
        (2, "NOVIEMBRE_25", "50B02", "Beta", "2"),
        (3, "NOVIEMBRE_25", "50F06", "Cerrada", "1"),
        (4, "ENERO_26", "50A01", "Alfa", "9"),
        (5, "ENERO_26_V2", "50A01", "Alfa", "2"),
        (6, "ENERO_26_V2", "50B02", "Beta", "2"),
        (7, "ENERO_26_V2", "50C03", "OKM Gama", "2"),
        (8, "ENERO_26_V2", "50D04", "Tienda Gama", "4"),
        (9, "ENERO_26_V2", "50E05", "Vacia", "1"),
    ],
    "raw_job_catalog": [
        (1, "Jefe", "Lider", "1"),
        (2, "Cajero PT22", "Caja", "0,5"),
        (3, "Cajero PT11", "Caja", "0,25"),
    ],
    "raw_group_factors": [(1, "0.5", "Caja")],
    "raw_roster": [
        (1, "1-9", "Alfa", "Jefe"),
        (2, "2-7", "Alfa", "Cajero PT22"),
        (3, "3-5", "Beta", "Cajero PT11"),
        (4, "4-3", "Beta"),
        (5, "5-1", "Gama", "Jefe"),
        (6, "06-K", "Cerrada", "Jefe"),
        (7, "7-7", "oficina."),
        (8, None, None),
        (9, "7-7", "Oficina"),
    ],
    "raw_hr": [
        (1, "19", "Jefe"),
        (2, "27", "Jefe"),
        (3, "35", "Cajero PT11"),
        (4, "43", "Jefe", "0.25"),
        (5, "6K", "Jefe", "0"),
        (6, "86", "Cajero PT22", "1"),
    ],
    "raw_override_list": [
        (1, "4-3", "0.250"),
        (2, "6k", "0.5"),
        (3, "9-4", "1"),
        (4, "86", "x"),
    ],
    "raw_leaves": [
        # A 42-day medical leave; an overlapping 59-day vacation takes priority from 1 February.
        (1, "19", "Licencia", "10/01/2026", "20/02/2026"),
        (2, "19", "Vacaciones", "01/02/2026", "31/03/2026"),
        # Two adjacent leaves, one after a one-day gap, and one contained in the first.
        (3, "27", "Licencia", "01/02/2026", "10/02/2026"),
        (4, "27", "Licencia", "11/02/2026", "20/02/2026"),
        (5, "27", "Licencia", "22/02/2026", "23/02/2026"),
        (6, "27", "Licencia", "02/02/2026", "03/02/2026"),
        (7, "35", "Licencia", "20/01/2026", None),
        (8, "51", "Licencia", "30/01/2026", "14/02/2026"),
        (9, "43", "Licencia", "01/02/2026", "28/02/2026"),
    ],
    # Person 35 is hired on the day of their termination, and person 43 two days after theirs.
    "raw_hires": [
        (1, "19", "2025-11-10"),
        (2, "86", "2025-11-01"),
        (3, "86", "2025-12-15"),
        (4, "35", "2026-01-20"),
        (5, "43", "2026-01-02"),
    ],
    "raw_terminations": [(1, "35", "2026-01-20"), (2, "43", "2025-12-31")],
    "roster_archive": [
        (OCTOBER_31, 1, "19", "Alfa"),
        (OCTOBER_31, 2, "86", "Vacia"),
        (DECEMBER_31, 1, "1-9", "OKM alfa"),
        (DECEMBER_31, 2, "27", "Beta"),
        (DECEMBER_31, 3, "86", "Beta"),
        (DECEMBER_31, 3, "86", "Beta"),
        (jan(31), 1, "19", "Alfa"),
        (jan(31), 2, "27", "Alfa"),
        (jan(31), 3, "35", "Beta"),
    ],
}

# Store code, start date, end date, actual FTE, FTE gap, long-leave headcount, vacation headcount.
CAPACITY = [
    ("50A01", jan(1), jan(9), 2, 0, 0, 0),
    ("50A01", jan(10), jan(31), 1, -1, 1, 0),
    ("50A01", feb(1), MARCH_31, 2, 0, 0, 1),
    ("50B02", jan(1), jan(31), 0.75, -1.25, 0, 0),
    ("50B02", feb(1), feb(28), 0.75, -1.25, 1, 0),
    ("50B02", date(2026, 3, 1), MARCH_31, 0.75, -1.25, 0, 0),
    ("50C03", jan(1), jan(29), 1, -1, 0, 0),
    ("50C03", jan(30), feb(14), 0, -2, 1, 0),
    ("50C03", feb(15), MARCH_31, 1, -1, 0, 0),
    ("50D04", jan(1), jan(29), 1, -3, 0, 0),
    ("50D04", jan(30), feb(14), 0, -4, 1, 0),
    ("50D04", feb(15), MARCH_31, 1, -3, 0, 0),
]

EXPECTED = {
    "daily_store_capacity": [
        (store_code, start_date + timedelta(offset), *metrics)
        for store_code, start_date, end_date, *metrics in CAPACITY
        for offset in range((end_date - start_date).days + 1)
    ],
    "understaffing_streaks": [
        ("50A01", jan(10), jan(31), 22, -1, jan(10), 22),
        ("50B02", jan(1), MARCH_31, 90, -1.25, jan(1), 112.5),
        ("50C03", jan(1), MARCH_31, 90, -2, jan(30), 106),
        ("50D04", jan(1), MARCH_31, 90, -4, jan(30), 286),
    ],
    "staffing_history": [
        (DECEMBER_31, "50A01", "NOVIEMBRE_25", 1, 3, 1, -2),
        # Person 86 has an FTE override of 1, which is counted once for each of their two hire records.
        (DECEMBER_31, "50B02", "NOVIEMBRE_25", 2, 2, 3, 1),
        (jan(31), "50A01", "ENERO_26_V2", 2, 2, 1, -1),
        (jan(31), "50B02", "ENERO_26_V2", 1, 2, 0.5, -1.5),
    ],
    "gap_change_attribution": [
        (jan(31), "50A01", DECEMBER_31, 0, 1, 0, 0, -1, -1, 1),
        (jan(31), "50B02", DECEMBER_31, 0.5, 0, 2, 1, 0, 0, -2.5),
    ],
    "monthly_store_absence": [
        ("50A01", jan(1), 1, 22, 22, 0),
        ("50A01", feb(1), 2, 10, 10, 5),
        ("50B02", jan(1), 1, 12, 12, 0),
        ("50B02", feb(1), 2, 10, 10, 0),
        ("50C03", jan(1), 1, 2, 2, 0),
        ("50C03", feb(1), 1, 5, 5, 0),
        ("50D04", jan(1), 1, 2, 2, 0),
        ("50D04", feb(1), 1, 5, 5, 0),
    ],
    "medical_leave_spells": [
        ("19", jan(10), feb(20), 42, 1, 42),
        ("27", feb(1), feb(20), 20, 3, 10),
        ("27", feb(22), feb(23), 2, 1, 2),
        ("43", feb(1), feb(28), 28, 1, 28),
        ("51", jan(30), feb(14), 16, 1, 16),
    ],
    "masked_medical_leaves": [
        ("19", "VACACIONES", True, False, False),
        ("27", "LICENCIA", False, False, True),
        ("35", "LICENCIA", False, True, False),
    ],
    "employment_spells": [
        ("19", date(2025, 11, 10), 1, None, "open", None),
        ("35", jan(20), 1, jan(20), "termination", 1),
        ("43", jan(2), 1, None, "open", None),
        ("86", NOVEMBER, 1, date(2025, 12, 14), "rehire", 44),
        ("86", date(2025, 12, 15), 2, None, "open", None),
    ],
    "monthly_turnover": [
        ("CAJA", NOVEMBER, 0, 1, 0, 1, 0),
        ("CAJA", DECEMBER, 1, 1, 1, 1, 1),
        ("CAJA", jan(1), 1, 1, 1, 1, 1),
        ("LIDER", NOVEMBER, 0, 1, 0, 1, 0),
        ("LIDER", DECEMBER, 1, 0, 0, 1, 0),
        ("LIDER", jan(1), 1, 1, 0, 2, 0),
    ],
    "terminated_on_roster": [("35", jan(20), 16, 1)],
    "roster_changes": [
        (DECEMBER_31, "27", "BETA", OCTOBER_31, "joined"),
        (DECEMBER_31, "86", "BETA", OCTOBER_31, "moved_in"),
        (DECEMBER_31, "86", "VACIA", OCTOBER_31, "moved_out"),
        (jan(31), "27", "ALFA", DECEMBER_31, "moved_in"),
        (jan(31), "27", "BETA", DECEMBER_31, "moved_out"),
        (jan(31), "35", "BETA", DECEMBER_31, "joined"),
        (jan(31), "86", "BETA", DECEMBER_31, "left"),
    ],
    "budget_changes": [
        (jan(1), "50A01", NOVEMBER, 2, 3, -1, "changed"),
        (jan(1), "50B02", NOVEMBER, 2, 2, 0, "same"),
        (jan(1), "50C03", NOVEMBER, 2, None, 2, "added"),
        (jan(1), "50D04", NOVEMBER, 4, None, 4, "added"),
        (jan(1), "50E05", NOVEMBER, 1, None, 1, "added"),
        (jan(1), "50F06", NOVEMBER, None, 1, -1, "dropped"),
    ],
    "store_job_mix": [
        ("50A01", "LIDER", 2, 2, 2, 1),
        ("50B02", "CAJA", 1, 0.5, 0.5, 2 / 3),
        ("50B02", "LIDER", 1, 1, 0.25, 1 / 3),
        ("50C03", "LIDER", 1, 1, 0, None),
        ("50D04", "LIDER", 1, 1, 0, None),
    ],
    "understaffed_ranking": [
        ("50D04", "TIENDA GAMA", 4, 0, 1, 4 / 7.25),
        ("50C03", "GAMA", 2, 0, 2, 6 / 7.25),
        ("50B02", "BETA", 1.25, 0.375, 3, 1),
    ],
    "report_control_totals": [(9, 10, 4, 1, 2, 6.75, 4, 4, 3, 6, 2.75)],
    "leave_threshold_curve": [(16, 1, 2, 2), (10, 1, 1, 3)],
    "person_id_coverage": [
        ("19", 1, 1, 1, 0, 2, 2),
        ("27", 1, 1, 0, 0, 4, 2),
        ("35", 1, 1, 1, 1, 1, 2),
        ("43", 1, 1, 1, 1, 1, 2),
        ("51", 1, 0, 0, 0, 1, 2),
        ("06K", 1, 0, 0, 0, 0, 1),
        ("6K", 0, 1, 0, 0, 0, 1),
        ("77", 2, 0, 0, 0, 0, 1),
        ("86", 0, 1, 2, 0, 0, 1),
    ],
    "ids_unknown_to_hr": [
        ("51", 1, "not_in_hr", None),
        ("06K", 1, "leading_zeros", "6K"),
        ("77", 2, "bad_check_character", None),
    ],
    "override_reconciliation": [
        ("43", 0.25, 0.25, "equal"),
        ("6K", 0, 0.5, "different"),
        ("86", 1, None, "hr_only"),
        ("94", None, 1, "list_only"),
    ],
    "title_source_conflicts": [("CAJERO PT22", "JEFE", 1, 1, 0.5, 1, 0.5)],
    "title_weight_disagreements": [("CAJERO PT11", 11, 0.25, 0.5, "group", 1, 0.25)],
    "unmatched_store_labels": [
        ("CERRADA", "CERRADA", 1, 1, "not_in_force"),
        ("OFICINA", "OFICINA", 2, 1, "unknown"),
        ("", "", 1, 1, "blank"),
    ],
    "unstaffed_stores": [("50E05", "VACIA", 1, OCTOBER_31)],
    "store_key_collisions": [
        ("50C03", "GAMA", "GAMA", 2, 2, False, 1),
        ("50D04", "GAMA", "TIENDA GAMA", 4, 2, True, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_exports(tmp_path_factory.mktemp("by-hand"), EXPORTS)
    queries = get_builtin_queries()
    return dict(
        zip(
            EXPECTED,
            map_concurrently(
                spark,
                lambda name: collect_rows(queries[name](spark, input_dir)),
                EXPECTED,
            ),
        )
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name])

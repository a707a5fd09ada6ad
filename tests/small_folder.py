"""The synthetic store chain from ``small_chain``, represented as a folder of workbooks."""

from datetime import UTC, datetime
from itertools import count

from tests.small_chain import SAMPLE_EXPORTS
from tests.xlsx_files import WorkbookData, build_text_workbook

ROSTER = "GestionAsistencia"
BUDGET = "00 - FTE AUTORIZADO"
LEAVES = "PermisosAsignados"
BUDGET_HEADERS = ["Ceco", "Nombre Maestra", "FTE Aut"]
_PERSON_ID_HEADER = "Chile RUN - Rol Único Nacional National ID Information"
_file_ids = count()


def _make_sheet(
    header_row: int, headers: list[str], export_name: str, skip: int = 1
) -> dict:
    rows = [row[skip:] for row in SAMPLE_EXPORTS[export_name] if "ENERO_26" not in row]
    return dict(enumerate([headers, *rows], header_row))


SAMPLE_WORKBOOKS = {
    ROSTER: {
        "Sheet1": _make_sheet(1, ["Identificador", "Grupo", "Cargo"], "raw_roster")
    },
    "Activos_inactivos": {
        "A": _make_sheet(
            0, [_PERSON_ID_HEADER, "Employment Details Hire Date"], "raw_hires"
        )
    },
    "Copia_de_bajas": {
        "A": _make_sheet(
            0,
            [_PERSON_ID_HEADER, "Employment Details Termination Date"],
            "raw_terminations",
        )
    },
    "ListaEmpleados_Talana": {
        "A": _make_sheet(0, ["Rut", "Puesto", "Inclusion"], "raw_hr")
    },
    LEAVES: {"A": _make_sheet(0, ["Rut", "Motivo", "Desde", "Hasta"], "raw_leaves")},
    "Agrupador 5": {
        "AGRUPADOR": _make_sheet(
            4, ["Cargo", "Agrupa Cargo_2", "FTE Teorico"], "raw_job_catalog"
        )
    },
    BUDGET: {
        "COMPOSICION FTE": _make_sheet(2, ["Factor", "Cargo"], "raw_group_factors"),
        "FEBRERO_26": _make_sheet(6, BUDGET_HEADERS, "raw_store_budget", skip=2),
    },
}


def make_roster_workbook(
    *rows: tuple, headers: tuple[str, ...] = ("Identificador", "Grupo", "Cargo")
) -> WorkbookData:
    return {"Sheet1": dict(enumerate([headers, *rows], 1))}


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2026, 2, 5, hour, tzinfo=UTC)


def make_file_rows(
    folder: str, workbooks: dict[str, WorkbookData | bytes], hour: int = 1
) -> list[tuple]:
    """Build one row of the ``workbooks`` table per file."""
    return [
        (
            next(_file_ids),
            folder,
            f"{name} {hour}.xlsx",
            timestamp_at_hour(hour),
            workbook if isinstance(workbook, bytes) else build_text_workbook(workbook),
        )
        for name, workbook in workbooks.items()
    ]

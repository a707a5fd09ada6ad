"""File name patterns and expected table layouts for each feed."""

from dataclasses import dataclass

# File name patterns of the seven feeds, as exported by the source systems.
FEED_PATTERNS = {
    "roster": "GestionAsistencia*.xls*",
    "hires": "Activos_inactivos*.xls*",
    "terminations": "Copia_de_bajas*.xls*",
    "hr": "Lista*Empleados_Talana*.xls*",
    "leaves": "PermisosAsignados*.xls*",
    "budget": "00 - FTE AUTORIZADO*.xls*",
    "catalog": "Agrupador 5*.xls*",
}

# Special sheet selectors. Sheet names cannot contain brackets, so these never collide with a real name.
FIRST_SHEET = "[first]"
EFFECTIVE_SHEET = "[in force]"


@dataclass(frozen=True)
class Header:
    """Criteria for detecting a header row.

    The header is the first non-empty row from ``first_row`` to ``last_row`` (zero-based) with a cell that exactly
    matches ``equal`` (at index ``equal_at``, if given) and a cell that contains the substring ``containing``.
    """

    first_row: int
    last_row: int
    equal: str | None = None
    equal_at: int | None = None
    containing: str | None = None


@dataclass(frozen=True)
class Field:
    """A column located by a fixed ``position`` or by the first matching entry in ``headers``.

    ``=TEXT`` requires an exact header match; other entries match as substrings.
    """

    name: str
    headers: tuple[str, ...] = ()
    position: int | None = None
    required: bool = True


@dataclass(frozen=True)
class Layout:
    table_name: str
    feed: str
    wanted_sheet: str
    header: Header
    fields: tuple[Field, ...]


# The column headers below come from the source systems and are listed in priority order.
_NATIONAL_ID_HEADERS = ("=CHILE RUN - ROL ÚNICO NACIONAL NATIONAL ID INFORMATION",)
_ID_KEYWORDS = ("RUT", "RUN", "NATIONAL ID")
_TITLE_KEYWORDS = ("CARGO", "PUESTO", "POSICION", "POSITION", "JOB")

ROSTER = Layout(
    "roster",
    "roster",
    "Sheet1",
    Header(1, 1),
    (
        Field("person_id", ("=IDENTIFICADOR",)),
        Field("store_label", ("=GRUPO",)),
        Field("job_title", ("=CARGO", *_TITLE_KEYWORDS), required=False),
    ),
)
HIRES = Layout(
    "hires",
    "hires",
    FIRST_SHEET,
    Header(0, 0),
    (
        Field("person_id", _NATIONAL_ID_HEADERS),
        Field("hired_at", ("=EMPLOYMENT DETAILS HIRE DATE",)),
    ),
)
TERMINATIONS = Layout(
    "terminations",
    "terminations",
    FIRST_SHEET,
    Header(0, 0),
    (
        Field("person_id", _NATIONAL_ID_HEADERS),
        Field("terminated_at", ("=EMPLOYMENT DETAILS TERMINATION DATE",)),
    ),
)
HR_TITLES = Layout(
    "hr_titles",
    "hr",
    FIRST_SHEET,
    Header(0, 0),
    (
        Field("person_id", (*_ID_KEYWORDS, "IDENTIFICADOR")),
        Field("job_title", _TITLE_KEYWORDS),
    ),
)
OVERRIDES = Layout(
    "overrides",
    "hr",
    FIRST_SHEET,
    Header(0, 0),
    (
        Field("person_id", _ID_KEYWORDS),
        Field("override_fte", ("FTE INCLUSION", "INCLUSION FTE", "INCLUSION")),
    ),
)
LEAVES = Layout(
    "leaves",
    "leaves",
    FIRST_SHEET,
    Header(0, 0),
    (
        Field("person_id", ("=RUT", *_ID_KEYWORDS, "IDENTIFICADOR")),
        Field(
            "leave_type",
            ("=TIPO PERMISO", "TIPO", "MOTIVO", "PERMISO", "AUSENCIA", "CLASE"),
        ),
        Field("start_date", ("=FECHA INICIO", "INICIO", "DESDE", "START")),
        Field("end_date", ("=FECHA FIN", "TERMINO", "HASTA", "FIN", "END")),
    ),
)
STORE_BUDGET = Layout(
    "store_budget",
    "budget",
    EFFECTIVE_SHEET,
    Header(0, 199, equal="CECO", containing="NOMBRE MAESTRA"),
    (
        Field("store_code", ("=CECO",)),
        Field("master_name", ("=NOMBRE MAESTRA",)),
        Field("authorized_fte", ("=FTE AUT",)),
    ),
)
GROUP_FACTORS = Layout(
    "group_factors",
    "budget",
    "COMPOSICION FTE",
    Header(0, 49, equal="CARGO", equal_at=1),
    (Field("group_fte", position=0), Field("job_group", position=1)),
)
JOB_CATALOG = Layout(
    "job_catalog",
    "catalog",
    "AGRUPADOR",
    Header(4, 4),
    (
        Field("job_title", ("=CARGO",)),
        Field("job_group", ("=AGRUPA CARGO_2",)),
        Field("catalog_fte", ("=FTE TEORICO",)),
    ),
)
OVERRIDE_LIST = Layout(
    "override_list",
    "catalog",
    "INCLS",
    Header(3, 3),
    (
        Field("person_id", ("=IDENTIFICADOR", "IDENTIFICADOR", "RUT", "RUN")),
        Field("override_fte", ("=FTE INCLS", "FTE INCLS", "INCLS", "FTE")),
    ),
)
# Alternative job catalog layout for files whose header row and column names are not known in advance.
AUTODETECT_JOB_CATALOG = Layout(
    "job_catalog",
    "catalog",
    "AGRUPADOR",
    Header(0, 199, equal="CARGO", containing="FTE"),
    (
        Field("job_title", ("=CARGO",)),
        Field("job_group", ("AGRUPA CARGO",)),
        Field("catalog_fte", ("FTE TEORICO", "FTE TEORI", "FTE")),
    ),
)

REPORT_LAYOUTS = (
    ROSTER,
    HIRES,
    TERMINATIONS,
    HR_TITLES,
    OVERRIDES,
    LEAVES,
    STORE_BUDGET,
    GROUP_FACTORS,
    JOB_CATALOG,
)
ALL_LAYOUTS = (*REPORT_LAYOUTS, OVERRIDE_LIST)

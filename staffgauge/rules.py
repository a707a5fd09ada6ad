"""Immutable configuration for the report's business rules."""

from dataclasses import dataclass
from decimal import Decimal

# Month names as spelled in the budget workbook's sheet names, in calendar order.
SPANISH_MONTHS = (
    "ENERO",
    "FEBRERO",
    "MARZO",
    "ABRIL",
    "MAYO",
    "JUNIO",
    "JULIO",
    "AGOSTO",
    "SEPTIEMBRE",
    "OCTUBRE",
    "NOVIEMBRE",
    "DICIEMBRE",
)


@dataclass(frozen=True)
class Rules:
    """Business rules for identifying stores, validating FTE weights and classifying long medical leave."""

    # Prefixes stripped from store names to build the join key and the display name, respectively.
    key_prefixes: tuple[str, ...] = ("OKM", "OXXO", "TIENDA", "LOCAL")
    display_prefixes: tuple[str, ...] = ("OKM", "OXXO")
    month_names: tuple[str, ...] = SPANISH_MONTHS
    # Cost centre codes that identify stores. The pattern matches 46,656 possible codes.
    store_code_pattern: str = "50[A-Z0-9]{3}"
    max_store_fte: Decimal = Decimal("500")
    max_catalog_fte: Decimal = Decimal("1.2")
    # Labels of the total and header rows that appear among the job groups in the factor sheet.
    factor_labels: tuple[str, ...] = ("FTE AUTORIZADO", "CARGO")
    full_week_hours: int = 44
    # Substrings that classify a leave type as medical leave or vacation.
    medical_keyword: str = "LICEN"
    vacation_keyword: str = "VAC"
    # Medical leave longer than this threshold excludes a person from the store's capacity.
    long_leave_days: int = 15
    # Fall back to the roster's job title when the HR list has none for the person.
    roster_title_fallback: bool = True
    # Count each person once per store, regardless of duplicates in the roster, hire and termination feeds.
    collapse_duplicates: bool = False


DEFAULT_RULES = Rules()

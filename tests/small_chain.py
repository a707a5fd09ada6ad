"""A synthetic store chain whose report can be computed by hand. Each of its eight employees exercises one rule."""

from datetime import date

TODAY = date(2026, 2, 5)

SAMPLE_EXPORTS = {
    "raw_store_budget": [
        (1, "FEBRERO_26", "50A01", "OXXO Ñuñoa", "3"),
        (2, "FEBRERO_26", "50a01", "OXXO Ñuñoa", "4"),
        (3, "FEBRERO_26", "50A01", "OXXO Ñuñoa", "900"),
        (4, "FEBRERO_26", "50B02", "OKM Plaza–Sur", "2.5"),
        (5, "FEBRERO_26", "50C03", "Tienda Vacía", "2"),
        (6, "FEBRERO_26", "60X01", "Oficina", "10"),
        (7, "FEBRERO_26", "50D04", "Local Coma", "2,5"),
        (8, "FEBRERO_26", "TOTAL", None, "21.5"),
        (9, "ENERO_26", "50A01", "OXXO Ñuñoa", "7"),
    ],
    "raw_roster": [
        (1, "1-1", "OKM NUNOA", "Cajero PT20"),
        (2, "2-k", "oxxo ñuñoa"),
        (3, "3-3", "Tienda Ñuñoa"),
        (4, "4-4", "Ñuñoa"),
        (5, "5-5", "Plaza Sur"),
        (6, "6-6", "LOCAL PLAZA-SUR", "Cajero PT20"),
        (7, "7-7", "Plaza Sur"),
        (8, "8-8", "Oficina"),
    ],
    "raw_hr": [
        (1, "11", "Jefe"),
        (2, "2K", "Cajero PT30"),
        (3, "33", "Jefe", "no"),
        (4, "44", "Cajero PT30", "0.5"),
        (5, "44", "Jefe"),
        (6, "55", "Jefe"),
        (7, "77", "Reponedor"),
        (8, "88", "Jefe", "0"),
    ],
    "raw_job_catalog": [
        (1, "Jefe", "Lider", "1"),
        (2, "Cajero PT30", "PT 30", "0,68"),
        (3, "Cajero PT20", "PT 20", "0,45"),
        (4, "Reponedor", "Apoyo", "1,5"),
    ],
    "raw_group_factors": [
        (1, "1", "Lider"),
        (2, "0.7", "PT 30"),
        (3, "12", "FTE Autorizado"),
    ],
    "raw_leaves": [
        (1, "1-1", "Licencia médica", "22/01/2026", "05/02/2026"),
        (2, "2-K", "Licencia médica", "01/12/2025", "31/12/2025"),
        (3, "3-3", "Licencia médica", "05/02/2026", "20/02/2026"),
        (4, "3-3", "Vacaciones", "01/10/2025", "31/10/2025"),
        (5, "4-4", "Licencia médica", "01/02/2026", "28/02/2026"),
        (6, "5-5", "Licencia médica", "01/02/2026", "20/02/2026"),
        (7, "5-5", "Vacaciones", "26/01/2026", "24/02/2026"),
        (8, "6-6", "Licencia médica", "01/01/2026", None),
        (9, "7-7", "Licencia médica", "sin fecha", "28/02/2026"),
    ],
    "raw_hires": [(1, "7-7", "2023-03-01"), (2, "7-7", "2025-06-01")],
    "raw_terminations": [(1, "1-1", "2026-01-31")],
}

EXPECTED_SUMMARY = [
    ("50A01", "ÑUÑOA", 4, 4.0, 2.2, -1.8),
    ("50B02", "PLAZA–SUR", 3, 2.5, 3.45, 0.95),
]

"""Generate small exports with many edge cases. All data is synthetic, including the corrupt records and files.

Values are drawn from short lists to force key collisions, ties between leave records and exact boundary values.
"""

from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.xlsx_files import WorkbookData, build_text_workbook

NAMES = [
    "Ñuñoa",
    "N\u0303un\u0303oa",
    "Plaza–Sur",
    "Plaza Sur",
    "Nº 5",
    "Tienda OKM A",
    "Río",
    "Rios",
    "Mar",
    "—",
    "Local",
]
TITLES = [
    "Cajero",
    "Cajera",
    "Cajéro",
    "Cajero PT20",
    "Cajero PT30",
    "Cajera PT 30",
    "Jefe",
    "PT 45",
    "Part Time 22",
    "Aseo",
]
GROUPS = ["Caja", "Cája", "Jefatura", "Parcial", "Cargo", "FTE Autorizado", " ", None]
NUMBERS = [
    "0",
    "1",
    ".5",
    " 0.25\xa0",
    "1e-1",
    "1.2",
    "1.2000005",
    "0.6818185",
    "-1",
    "0,5",
    "1.234,5",
    "NaN",
    "no",
    "",
    None,
]
BUDGETS = ["0", "2", "4.5", "12", "25", "40", "500", "500.1", "-1", "2,5", None]
LEAVE_TYPES = [
    "Licencia médica",
    "licencia",
    "Licencia por vacuna",
    "Vacaciones",
    "Permiso",
    "",
    None,
]
SHEETS = [
    "Borrador",
    "OCTUBRE_25",
    "diciembre_25",
    "FEBRERO_26",
    "FEBRERO_26_V2",
    "MARZO_2026",
    " ABRIL_26",
]
REMARKS = [
    None,
    "",
    " x ",
    'a "b", c\\',
    "one\ntwo\r\nthree\rfour",
    "\\",
    '"',
    '""',
    "#1",
    "🙂",
    "null",
    "\t",
]
REMARKS += [
    "a\x00b",
    "\x00",
    "\ufeffa",
    "\x1a",
    "a\u2028b\x85",
    "\\N",
    "\r",
    "\n",
    '\\"',
    "x" * 10_000,
]
BAD_DATES = [
    None,
    "",
    "31/02/2026",
    "31/12/9999",
    "1/2/26",
    "1/2-2026",
    "2026-02-05 24:00",
    "46058",
    "2025-09-07 0:30",
]


class EdgeCaseGenerator(Random):
    def spell(self, text: str | None) -> str | None:
        if text is None or self.random() < 0.06:
            return self.choice([None, "", " \xa0"])
        return self.choice(
            [text, text.upper(), text.lower(), f"\t{text} ", text.replace(" ", "\xa0 ")]
        )

    def person(self) -> str | None:
        number = 7 if self.random() < 0.1 else self.randrange(1, 70)
        return self.spell(
            self.choice(
                [f"{number}-k", f"{number}K", f" {number} - K"] * 5
                + [f"0{number}-K", "n/a"]
            )
        )

    def store(self) -> str | None:
        name = self.choice(
            [*NAMES, f"Sur {self.randrange(30)}", f"Norte {self.randrange(4)}"]
        )
        return self.spell(
            self.choice(["", "OKM ", "OXXO ", "Tienda ", "OKM OXXO "]) + name
        )

    def title(self) -> str | None:
        return self.spell(self.choice(TITLES))

    def code(self) -> str | None:
        return self.spell(
            self.choice(
                [f"50A{self.randrange(16):02}"] * 8 + ["TOTAL", "60A01", "50A011"]
            )
        )

    def typed_date(self, day: date, day_first: bool) -> str | None:
        a, b = (day.day, day.month) if day_first else (day.month, day.day)
        date_strings = [
            f"{a}/{b}/{day.year}",
            f" {a:02}-{b:02}-{day.year} 9:05",
            f"{day}",
            f"{day}T23:59:59",
        ]
        return self.choice(BAD_DATES if self.random() < 0.1 else date_strings)

    def event(self) -> tuple:
        event_date = date(2026, 2, 6) - timedelta(
            self.choice([0, 1, 2, 6, 189, 190, 370, self.randrange(900)])
        )
        return self.person(), self.typed_date(event_date, False)

    def leave(self) -> tuple:
        start = date(2026, 2, 5) + timedelta(
            self.choice([0, 1, -14, -15, -16, self.randrange(-150, 60)])
        )
        end = start + timedelta(self.choice([-2, -1, 0, 1, 7, 14, 14, 15, 15, 30]))
        return (
            self.person(),
            self.spell(self.choice(LEAVE_TYPES)),
            self.typed_date(start, True),
            self.typed_date(end, True),
        )

    def recorded_at(self) -> datetime | None:
        hours = self.choice([0, -1, self.randrange(-3000, 500)])
        return (
            None
            if self.random() < 0.1
            else datetime(2026, 1, 16, tzinfo=UTC) + timedelta(hours=hours)
        )

    def numbered(self, count: int, make_row) -> list[tuple]:
        return [
            (row_number, *make_row())
            for row_number in self.sample(range(-5, 3 * count), count)
        ]

    def table(
        self, header_row: int, columns: list[list[str]], make_row
    ) -> dict[int, list]:
        """Generate a sheet with shuffled and extra columns, occasionally renaming a header or shifting the header row."""
        headers = [
            aliases[0] if self.random() < 0.88 else self.choice(aliases)
            for aliases in columns
        ] + [None, "Nota"]
        column_order = self.sample(range(len(headers)), len(headers))
        header_row += self.random() < 0.04
        rows = [headers] + [
            [*make_row(), self.choice(["x", "", None]), " y"]
            for _ in range(self.choice([0, *[14] * 9]))
        ]
        sheet_rows = {
            header_row + n: [cells[i] for i in column_order]
            for n, cells in enumerate(rows)
        }
        return {0: ["Informe"]} | sheet_rows | {header_row + 30: ["", None]}

    def books(self) -> dict[str, WorkbookData]:
        """Generate one workbook per feed, keyed by file name prefix."""
        national_id_headers = [
            "Chile RUN - Rol Único Nacional National ID Information",
            "RUN",
        ]
        budget_columns = [
            [" Ceco", "CECO 2"],
            ["Nombre\xa0Maestra", "Nombre Maestra 2"],
            ["FTE Aut", "FTE"],
        ]
        leave_columns = [
            ["Rut", "National ID"],
            ["Tipo Permiso", "Motivo"],
            ["Fecha Inicio", "Desde"],
            ["Fecha Fin", "Término"],
        ]
        catalog_columns = [
            ["Cargo"],
            ["Agrupa Cargo_2", "Agrupa Cargo"],
            ["FTE Teorico", "FTE Teórico"],
        ]

        def generate_weight():
            return self.choice(NUMBERS)

        def generate_budget_sheet():
            return self.table(
                self.choice([0, 3, 199]),
                budget_columns,
                lambda: (self.code(), self.store(), self.choice(BUDGETS)),
            )

        factors_sheet = {self.choice([2] * 8 + [49, 50]): [None, " cargo"]} | {
            60 + n: [generate_weight(), group] for n, group in enumerate(GROUPS)
        }
        return {
            "GestionAsistencia": {
                self.choice(["Sheet1"] * 12 + ["sheet1"]): self.table(
                    1,
                    [
                        ["Identificador"],
                        ["Grupo", "Sucursal"],
                        ["Cargo", "Puesto", "Función"],
                    ],
                    lambda: (self.person(), self.store(), self.title()),
                )
            },
            "Activos_inactivos": {
                "B": self.table(
                    0,
                    [national_id_headers, ["Employment Details Hire Date"]],
                    self.event,
                ),
                "A": {0: ["x"]},
            },
            "Copia_de_bajas": {
                "Hoja": self.table(
                    0,
                    [national_id_headers, ["Employment Details Termination Date"]],
                    self.event,
                )
            },
            "ListaEmpleados_Talana": {
                "Hoja": self.table(
                    0,
                    [
                        ["Rut", "Identificador", "Sueldo bruto"],
                        ["Cargo", "Job"],
                        ["FTE Inclusion", "Inclusión"],
                    ],
                    lambda: (self.person(), self.title(), generate_weight()),
                )
            },
            "PermisosAsignados": {
                "Hoja": self.choice(
                    [self.table(0, leave_columns, self.leave)] * 6 + [{}]
                )
            },
            "00 - FTE AUTORIZADO": {
                name: generate_budget_sheet()
                for name in self.sample(SHEETS, self.randint(1, 3))
            }
            | {"COMPOSICION FTE": factors_sheet},
            "Agrupador 5": {
                "INCLS": self.table(
                    3,
                    [["Identificador", "Persona"], ["FTE INCLS", "FTE"]],
                    lambda: (self.person(), generate_weight()),
                ),
                "AGRUPADOR": self.table(
                    4,
                    catalog_columns,
                    lambda: (self.title(), self.choice(GROUPS), generate_weight()),
                ),
            },
        }

    def folder(self) -> list[tuple]:
        """Generate the name, modification time and content of each file in one input folder."""
        files = [
            ("notas.txt", 9, b"text"),
            ("~$GestionAsistencia.xlsx", 9, b"\x07"),
            ("Copia-de-bajas.xlsx", 9, b""),
        ]
        for suffix in ("", " b"):
            for name, workbook in self.books().items():
                content = build_text_workbook(workbook)
                if self.random() < (0.3 if suffix else 0.98):
                    files.append(
                        (
                            f"{name}{suffix}.xlsx",
                            self.randrange(2),
                            content[:200] if self.random() < 0.03 else content,
                        )
                    )
        timestamped_files = [
            (name, datetime(2026, 2, 5, hour, tzinfo=UTC), content)
            for name, hour, content in files
        ]
        return [
            *timestamped_files,
            (
                timestamped_files[-1][0],
                datetime(2020, 1, 1, tzinfo=UTC),
                b"an older file of the same name",
            ),
        ]


def generate_edge_case_exports(seed: int) -> dict[str, list[tuple]]:
    gen = EdgeCaseGenerator(seed)
    roster_archive = [
        (snapshot_date, *row)
        for snapshot_date in (
            date(2025, 9, 30),
            date(2025, 11, 30),
            date(2026, 1, 31),
            date(2026, 2, 5),
        )
        for row in gen.numbered(50, lambda: (gen.person(), gen.store(), gen.title()))
    ]
    files = [
        (folder, *file)
        for folder in ["", "../up", "a b%/ñ", *"ABCDEFGHI"]
        for file in gen.folder()
    ]
    archived_workbooks = {
        f"{name}{n}.xls": workbook
        for n in range(12)
        for name, workbook in gen.books().items()
    } | {"x.xlsx": {"A": {0: ["x"]}}}
    return {
        "raw_roster": gen.numbered(
            120,
            lambda: (
                gen.person(),
                gen.store(),
                gen.title(),
                *gen.choices(REMARKS, k=3),
            ),
        ),
        "raw_hr": gen.numbered(
            70, lambda: (gen.person(), gen.title(), gen.choice(NUMBERS + [None] * 20))
        ),
        "raw_hires": [
            *gen.numbered(90, gen.event),
            (1000, "11K", "1678-01-01"),
            (1001, "12K", "2261-12-31 23:59"),
        ],
        "raw_terminations": gen.numbered(70, gen.event),
        "raw_leaves": [
            *gen.numbered(260, lambda: (*gen.leave(), None, gen.recorded_at())),
            *(
                (1000 + n, f"{n}K", "Licencia", "31/1/1900", "31/12/2261", None, None)
                for n in (11, 12, 13)
            ),
        ],
        "raw_store_budget": [
            *gen.numbered(
                300,
                lambda: (
                    gen.choice(SHEETS),
                    gen.code(),
                    gen.store(),
                    gen.choice(BUDGETS),
                ),
            ),
            (1000, "ENERO_26", "TOTAL", None, "9"),
        ],
        "raw_override_list": gen.numbered(
            60, lambda: (gen.person(), gen.choice(NUMBERS))
        ),
        "raw_job_catalog": gen.numbered(
            20,
            lambda: (gen.title(), gen.spell(gen.choice(GROUPS)), gen.choice(NUMBERS)),
        ),
        "raw_group_factors": gen.numbered(
            12, lambda: (gen.choice(NUMBERS), gen.spell(gen.choice(GROUPS)))
        ),
        "roster_archive": [
            *roster_archive,
            *roster_archive[::7],
            (date(2025, 12, 31), 1, None, "Mar", None),
        ],
        "workbooks": [(file_id, *file) for file_id, file in enumerate(files)],
        "sheet_rows": [
            (name, sheet, sheet_index, row_number, cells)
            for name, workbook in archived_workbooks.items()
            for sheet_index, (sheet, rows) in enumerate(workbook.items())
            for row_number, cells in rows.items()
        ],
    }

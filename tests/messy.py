"""Generate small input tables dominated by edge-case values. All people, notes and replies are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone

from carehouse.sources.schemas import FEEDS

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "ñ",
    "n\u0303",
    "～",
    "😀",
    'say "x"',
    "a;b,c",
    "x\ny",
    "x\r\ny",
    "b\\",
    "#",
]
CODES = [
    None,
    "",
    " ",
    "A01",
    "a01",
    "A011",
    "A01.1",
    " e119 ",
    "E11.9",
    "I10",
    "J45.01",
    "M54",
    "Z99",
    "Q47.3",
    "ñ01",
]
NAMES = [
    None,
    "",
    "Tos",
    "Gripe",
    "Gripe común",
    " GRIPE COMÚN, leve ",
    "Gripe comun leve",
    "Dolor lumbar del lado derecho",
    "Dolor lumbar del lado izquierdo",
    "한글 이름",
]
CLAIM_DATES = [
    *[
        None,
        "",
        "por confirmar",
        "2024-03-05",
        "30/02/2024",
        "05/03/24",
        "01/01/0000",
        "05/03/2024\n",
        "٠٥/٠٣/٢٠٢٤",
    ],
    *[
        "45000.5",
        "-0.5",
        "+4.5e4",
        "20240101",
        "1e-400",
        "1e400",
        "2958465",
        "2958466",
        "-693594",
        "NaN",
        "0x10",
    ],
]
AMOUNTS = [
    *[
        None,
        "",
        "S/D",
        "1,2,3",
        "+5",
        ",5",
        "5,",
        "1e3",
        " 12.345 ",
        "7,5",
        "0,005",
        "-0,005",
        "0",
        "-20",
    ],
    *[
        "9999999999999999,99",
        "9999999999999999,995",
        "123456789012345678901234567890123456789012",
    ],
]
VISIT_DATES = [
    *[None, "", "2024-02-30", "2024-3-5", "05/03/2024"],
    *["2024-03-05x", "0000-01-01", "2024-03-05\t", "2026-02-01"],
]
CONFIDENCES = [
    None,
    0,
    49,
    50,
    70,
    71,
    80,
    81,
    84.5,
    -0.5,
    "85",
    "85.5",
    "alta",
    "",
    True,
    [90],
    3e9,
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all nine input tables with many nulls, ties and duplicates, skewed so one member has a third of the rows."""
    generator = _MessyDataGenerator(seed)
    return {
        "certificates": [
            generator.certificate(member_id) for member_id in range(1, 41)
        ],
        "terms": generator.with_repeats([generator.term() for _ in range(130)]),
        "consultas": generator.with_repeats([generator.consulta() for _ in range(350)]),
        "claims": generator.with_repeats([generator.claim() for _ in range(500)]),
        "pathologies": [
            {"id": n, "code": generator.pick(CODES[:-3]), "name": generator.pick(NAMES)}
            for n in range(25)
        ],
        "model_replies": generator.with_repeats(
            [generator.reply(reply_id) for reply_id in range(500)]
        ),
        "note_labels": [
            {"consulta_id": consulta_id, "cie10": generator.pick(CODES)}
            for consulta_id in range(0, 320, 2)
        ],
        "certificate_changes": generator.with_repeats(
            [generator.change(change_id) for change_id in range(200)]
        ),
        "deliveries": generator.deliveries(160),
    }


class _MessyDataGenerator(random.Random):
    def pick(self, values, edge_cases=(), edge_case_rate=0.2):
        return self.choice(
            edge_cases if edge_cases and self.random() < edge_case_rate else values
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def day(self) -> date:
        return date(2023, 1, 1) + timedelta(
            self.randrange(37) * 30 + self.pick([0, 0, 1, 15, 28])
        )

    def instant(self) -> datetime:
        return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(
            hours=self.randrange(12)
        )

    def member(self) -> int | None:
        return self.pick([None, *range(2, 45)], [1], 1 / 3)

    def number(self) -> int | None:
        return self.pick([None, 5_000_000_000, *range(100, 130)])

    def certificate(self, member_id: int) -> dict:
        birth_dates = [
            None,
            date(1900, 1, 1),
            date(1952, 2, 29),
            date(2030, 6, 1),
            date(1960, 12, 31),
            date(1941, 1, 1),
        ]
        return {
            "id": member_id,
            "nombre": self.pick(TEXTS),
            "email": self.pick(
                [f"m{n}@mail.example" for n in range(60)],
                [None, "", " ", " M1@Mail.example "],
            ),
            "edad": self.pick([None, 70]),
            "ciudad": self.pick(TEXTS),
            "fecha_nacimiento": self.pick(
                [date(self.randrange(1935, 1970), 3, 1)], birth_dates, 0.4
            ),
            "numero_certificado": 99 if member_id == 1 else self.number(),
            "sexo": self.pick(["M", "F"], [None, "", "m"]),
        }

    def term(self) -> dict:
        start_date = self.day()
        return {
            "id": self.randrange(150),
            "certificate_number": self.member(),
            "fecha_inicio_vigencia": self.pick(
                [start_date], [None, date(2025, 12, 31), date(2026, 3, 1)], 0.1
            ),
            "fecha_fin_periodo": self.pick(
                [
                    start_date + timedelta(days)
                    for days in (-5, 0, 1, 14, 29, 30, 30, 365)
                ],
                [None, date(2025, 12, 31), date(2026, 1, 1), date(9999, 12, 31)],
                0.08,
            ),
        }

    def note(self) -> str | None:
        free_text = f"Refiere {self.pick(NAMES)}; impresión {self.pick(CODES)}.\n{self.pick(TEXTS)}"
        fields = {
            "motivo": self.pick([free_text], [None, 5, ["x"], {"a": "b"}]),
            "diagnostico": self.pick(TEXTS),
            self.pick(["plan", "Plan"]): self.pick(TEXTS, [True]),
            "signos": self.pick(
                [{"sistolica": self.pick([120, "120", None]), "peso_kg": 70.5}],
                [None, "{}", [1]],
            ),
            "medicamentos": self.pick(
                [[], ["a", "b"], ["a", 1, None, ["c"], "ñ"]], [None, "[]", {}]
            ),
        }
        text = json.dumps(fields, ensure_ascii=self.random() < 0.5)
        return self.pick(
            [free_text, text, f" {text}\n"],
            [*TEXTS, text[:-4], text + " fin", f"[{text}]", "{}"],
            0.4,
        )

    def consulta(self) -> dict:
        day = self.day()
        return {
            "id": self.randrange(300),
            "certificate_number": self.member(),
            "fecha_consulta": self.pick(
                [f"{day}", f" {day} ", f"{day} 25:00", f"{day}Tx"], VISIT_DATES, 0.1
            ),
            "specialty": self.pick(["Geriatría", "Urología"], TEXTS),
            "placed_by": self.pick(["MED-1", "MED-2"], [None, "", "med-1"]),
            "closure": self.note(),
        }

    def claim(self) -> dict:
        def make_date_string(day: date) -> str | None:
            variants = [
                f"{day:%d/%m/%Y}",
                f" {day.day}/{day.month}/{day.year} ",
                str((day - date(1899, 12, 30)).days),
            ]
            return self.pick(variants, CLAIM_DATES)

        day, name = self.day(), self.pick(NAMES)
        row = {column: self.pick(TEXTS) for column in FEEDS["claims"].columns}
        for column in ("ocurrido", "pagos", "coaseguro", "ivarec", "deducible"):
            row[column] = self.pick(
                [f"{int(self.lognormvariate(5, 1.5))},{self.randrange(100)}"], AMOUNTS
            )
        for column in ("fecha_pago", "fecha_primergasto", "mes_cont"):
            row[column] = make_date_string(day + timedelta(self.pick([-3, 0, 20, 130])))
        return row | {
            "siniestro": self.pick(
                [f"abc-{self.randrange(400):05d}"],
                [None, "", "ABC-00001", "9", "10"],
                0.15,
            ),
            "cie10": self.pick(CODES),
            "diagnosis": self.pick(
                [name], [f"x{name}", f"{name}".upper()[2:], f"{name}"[:-4]], 0.5
            ),
            "fecha_ocurrido": make_date_string(day),
            "causa": self.pick(["ENFERMEDAD", "ACCIDENTE"], [None, "accidente"]),
            "cve_mes": self.pick([f"{day:%Y%m}"], [None, ""]),
            "clasf_prov": self.pick([None, "Norte", "Sur"]),
            "numcertificado": self.pick([self.number()], [99], 1 / 3),
        }

    def reply(self, reply_id: int) -> dict:
        payload = {
            "diagnosis_text": self.pick(NAMES, [7]),
            "cie10_code": self.pick(CODES, [["A01"]], 0.05),
        }
        text = json.dumps(
            payload | self.pick([{"confidence": self.pick(CONFIDENCES)}], [{}])
        )
        parseable = [
            text,
            f"```json\n{text}\n```",
            f"Mira: ```\n{text}``` ya",
            f"``` x ```json{text}",
            f"\n {text}\n",
        ]
        unparseable = [
            None,
            None,
            "",
            text[:-3],
            f"{text} ya",
            f"```JSON{text}```",
            "[]",
        ]
        return {
            "reply_id": reply_id,
            "consulta_id": self.pick(range(320), [7], 0.1),
            "replied_at": self.instant(),
            "reply_text": self.pick(parseable, unparseable, 0.5),
            "error_text": self.pick([None, "timeout"]),
        }

    def change(self, change_id: int) -> dict:
        member_id = self.pick(range(30, 48), [1], 1 / 3)
        row = {
            "id": member_id,
            "nombre": self.pick([None, "a"]),
            "edad": self.pick([70, 71]),
        }
        change_type = self.pick(["I", "U", "U", "D", "d"])
        return row | {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": self.instant(),
        }

    def deliveries(self, count: int) -> list[dict]:
        files = self.with_repeats([self.delivery() for _ in range(count)])
        return [
            file | {"file_id": file_id, "delivered_at": self.instant()}
            for file_id, file in enumerate(files)
        ]

    def delivery(self) -> dict:
        source = self.pick(list(FEEDS.values()))
        row_factories = {
            "terms": self.term,
            "consultas": self.consulta,
            "claims": self.claim,
        }
        make_row = row_factories.get(
            source.name, lambda: self.certificate(self.randrange(99))
        )
        header = [
            *source.columns,
            *self.sample(
                ["OficinaOrigen", " Año fiscal!", "a_B", "", "nota", "nota"], 2
            ),
        ]
        header = self.pick([header], [header[1:], [*header, source.key]], 0.1)
        self.shuffle(header)

        def format_field(value) -> str:
            text = "" if value is None else str(value)
            must_quote = any(char in text for char in f'"\r\n{source.separator}')
            return (
                '"' + text.replace('"', '""') + '"'
                if must_quote or self.random() < 0.3
                else text
            )

        lines = [
            [
                self.pick([name, name.upper()]) if name in source.columns else name
                for name in header
            ]
        ]
        for _ in range(self.pick([1, 2, 6], [0], 0.1)):
            row = make_row() | self.pick(
                [{}], [{source.key: self.pick([None, 500, 501, 502])}], 0.4
            )
            invalid_values = [
                "x",
                " 1",
                "+1",
                "1.0",
                "3000000000",
                "9223372036854775808",
                "2023-02-29",
                "2023-1-1",
            ]
            row |= self.pick(
                [{}], [{self.pick(header): self.pick(invalid_values)}], 0.15
            )
            lines.append(
                [row.get(name, self.pick(["", "1", "-2.5"])) for name in header]
            )
        eol = self.pick(["\n", "\r\n", "\n\n"])
        text = eol.join(
            source.separator.join(map(format_field, line)) for line in lines
        )
        well_formed = [text, text + eol, f"\ufeff{text}", eol + text]
        malformed = [
            "",
            "\ufeff\n",
            f'{text}{eol}"',
            f"{text}{eol} ",
            text + source.separator,
            text.replace("1", '1"', 1),
        ]
        return {
            "feed": self.pick(
                [source.name], ["pathologies", source.name.upper()], 0.05
            ),
            "file_name": f"file_{self.randrange(100)}.csv",
            "csv_text": self.pick(well_formed, malformed, 0.15),
        }

"""Minimal source data that passes every data quality check. All people and notes are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carehouse.sources.schemas import SOURCES
from tests.support import make_input_df

RUN_TIME = datetime(2025, 6, 1, 6, tzinfo=timezone.utc)

CLINIC_TABLES = {
    "certificates": [
        {
            "id": 1,
            "nombre": "Ana",
            "fecha_nacimiento": date(1950, 12, 31),
            "numero_certificado": 101,
            "sexo": "F",
        },
        {
            "id": 2,
            "nombre": "Blas",
            "fecha_nacimiento": date(1939, 1, 1),
            "numero_certificado": 102,
            "sexo": "M",
        },
    ],
    "terms": [
        {
            "id": 9,
            "certificate_number": 1,
            "fecha_inicio_vigencia": date(2024, 3, 3),
            "fecha_fin_periodo": date.max,
        },
    ],
    "consultas": [
        {
            "id": 9,
            "certificate_number": 1,
            "fecha_consulta": "2024-03-03",
            "closure": 'Dice "tos";\nimpresión J06.9',
        },
        {"id": 10, "certificate_number": 2, "fecha_consulta": "2024-03-03 09:30"},
    ],
    "claims": [
        {
            "siniestro": "abc-00001",
            "cie10": "J06.9",
            "fecha_ocurrido": "1/3/2024",
            "numcertificado": 102,
        },
        {
            "siniestro": "abc-00002",
            "cie10": "I10",
            "fecha_ocurrido": "por confirmar",
            "numcertificado": 101,
        },
    ],
    "pathologies": [
        {"id": 1, "code": "J06.9", "name": "Catarro"},
        {"id": 2, "code": "I10", "name": "Tensión alta"},
    ],
}


def make_clinic_sources(
    spark: SparkSession, **extra_rows: list[dict]
) -> dict[str, DataFrame]:
    return {
        name: make_input_df(spark, name, rows + extra_rows.get(name, []))
        for name, rows in CLINIC_TABLES.items()
    }


def write_clinic_csv(folder: Path, **extra_rows: list[dict]) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in CLINIC_TABLES.items():
        (folder / SOURCES[name].file_name).write_bytes(
            csv_text(name, rows + extra_rows.get(name, [])).encode()
        )
    return str(folder)


def csv_text(name: str, records: Iterable[Mapping]) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        list(SOURCES[name].columns),
        delimiter=SOURCES[name].separator,
        lineterminator="\n",
    )
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def delivery(
    file_id: int, feed: str, *records: Mapping, name: str | None = None
) -> dict:
    return {
        "file_id": file_id,
        "feed": feed,
        "file_name": name or f"{feed}_{file_id}.csv",
        "delivered_at": RUN_TIME,
        "csv_text": csv_text(feed, records),
    }


def reply(reply_id: int, consulta_id: int, text: str | None) -> dict:
    return {
        "reply_id": reply_id,
        "consulta_id": consulta_id,
        "replied_at": RUN_TIME,
        "reply_text": text,
    }

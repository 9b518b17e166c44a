"""Schemas and file conventions for all inputs."""

from dataclasses import dataclass


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name, since names from files may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Source:
    """A CSV source definition. The first column is the key, and the file name is recorded as row lineage."""

    name: str
    file_name: str
    columns: dict[str, str]
    separator: str = ","

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    def columns_of_type(self, data_type: str) -> list[str]:
        return [
            name
            for name, declared_type in self.columns.items()
            if declared_type == data_type
        ]


CERTIFICATES = Source(
    "certificates",
    "certificate_dummy.csv",
    {
        "id": "bigint",
        "nombre": "string",
        "email": "string",
        "edad": "int",
        "ciudad": "string",
        "fecha_nacimiento": "date",
        "numero_certificado": "bigint",
        "sexo": "string",
    },
)
TERMS = Source(
    "terms",
    "terms_dummy.csv",
    {
        "id": "bigint",
        "certificate_number": "bigint",
        "fecha_inicio_vigencia": "date",
        "fecha_fin_periodo": "date",
    },
)
CONSULTAS = Source(
    "consultas",
    "consultas_dummy.csv",
    {
        "id": "bigint",
        "certificate_number": "bigint",
        "fecha_consulta": "string",
        "specialty": "string",
        "placed_by": "string",
        "closure": "string",
    },
    separator=";",
)
# Claims come from a spreadsheet. Dates and amounts remain strings until they are parsed in the silver layer.
CLAIMS = Source(
    "claims",
    "claims_dummy.csv",
    {
        "siniestro": "string",
        "state": "string",
        "cie10": "string",
        "diagnosis": "string",
        "fecha_ocurrido": "string",
        "fecha_pago": "string",
        "fecha_primergasto": "string",
        "ocurrido": "string",
        "pagos": "string",
        "coaseguro": "string",
        "ivarec": "string",
        "deducible": "string",
        "causa": "string",
        "cve_mes": "string",
        "mes_cont": "string",
        "tipo_pago": "string",
        "clasf_prov": "string",
        "numcertificado": "bigint",
    },
)
PATHOLOGIES = Source(
    "pathologies",
    "pathologies_clean.csv",
    {"id": "bigint", "code": "string", "name": "string"},
)

SOURCES = {
    source.name: source
    for source in (CERTIFICATES, TERMS, CONSULTAS, CLAIMS, PATHOLOGIES)
}

# The sources for which branch offices deliver files.
FEEDS = {source.name: source for source in (CERTIFICATES, TERMS, CONSULTAS, CLAIMS)}

INPUT_TABLES = {
    **{name: source.columns for name, source in SOURCES.items()},
    "model_replies": {
        "reply_id": "bigint",
        "consulta_id": "bigint",
        "replied_at": "timestamp",
        "reply_text": "string",
        "error_text": "string",
    },
    "note_labels": {"consulta_id": "bigint", "cie10": "string"},
    "certificate_changes": {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp",
        **CERTIFICATES.columns,
    },
    "deliveries": {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "delivered_at": "timestamp",
        "csv_text": "string",
    },
}

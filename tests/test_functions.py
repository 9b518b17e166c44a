"""Test column functions with hand-picked and fuzzed inputs. All inputs are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carehouse.functions import ages, codes, dates, json_text, numbers, text
from carehouse.functions.csv_text import split_records
from carehouse.session import temporary_settings
from tests.support import make_df


def apply_to_values(spark, function, values, data_type="string"):
    df = make_df(
        spark, f"position int, value {data_type}", enumerate(values)
    ).repartition(2)
    results = dict(df.select("position", function(F.col("value"))).collect())
    return {value: results[position] for position, value in enumerate(values)}


SPREADSHEET_DATES = {
    "05/03/2020": date(2020, 3, 5),
    " 5/3/2020 ": date(2020, 3, 5),
    "29/02/2020": date(2020, 2, 29),
    "10/10/1582": date(1582, 10, 10),
    "01/01/0001": date(1, 1, 1),
    "40000": date(2009, 7, 6),
    "40000.5": date(2009, 7, 7),
    "40000.49999999999999999999": date(2009, 7, 6),
    "+4e4": date(2009, 7, 6),
    "-0.5": date(1899, 12, 29),
    "0e999999999999": date(1899, 12, 30),
    "1e-999999999": date(1899, 12, 30),
    "2958465": date(9999, 12, 31),
    **dict.fromkeys(
        [
            "2958466",
            "20200101",
            "1e999",
            "30/02/2020",
            "2020-03-05",
            "05/03/20",
            "01/01/0000",
        ]
    ),
    **dict.fromkeys(
        ["05/03/2020\n", "\t40000", "4_000", "0x10", "40000d", "NaN", "", None]
    ),
}
AMOUNTS = {
    " 12.345 ": Decimal("12345.00"),
    "7,5": Decimal("7.50"),
    "-1.234.567,895": Decimal("-1234567.90"),
    "0,004" + "9" * 60: Decimal("0.00"),
    "0" * 60 + "1": Decimal("1.00"),
    "9999999999999999,99": Decimal("9999999999999999.99"),
    **dict.fromkeys(
        [
            "9999999999999999,995",
            "9" * 60,
            "+5",
            ",5",
            "5,",
            "1,2,3",
            "1e3",
            "S/D",
            "5\n",
            "",
            None,
        ]
    ),
}
VISIT_DATES = {
    **dict.fromkeys(["2024-02-29", " 2024-02-29 "], date(2024, 2, 29)),
    **dict.fromkeys(
        ["2024-02-29 99:99", "2024-02-29T", "2024-02-29 \n"], date(2024, 2, 29)
    ),
    **dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-9",
            "2024",
            "2024-02-29t",
            "2024-02-29\n",
            "0000-01-01",
            "",
            None,
        ]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (dates.spreadsheet_date, SPREADSHEET_DATES),
        (dates.leading_iso_date, VISIT_DATES),
        (numbers.spreadsheet_amount, AMOUNTS),
    ],
)
def test_invalid_values_parse_to_null_regardless_of_ansi_mode(
    spark, ansi, function, expected
):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_values(spark, function, list(expected)) == expected


def test_age_group_uses_inclusive_bounds_and_maps_null_to_oldest_group(spark):
    expected = {
        -3: "<65",
        64: "<65",
        65: "65-74",
        74: "65-74",
        75: "75-84",
        84: "75-84",
        85: "85+",
        None: "85+",
    }
    assert apply_to_values(spark, ages.age_group, list(expected), "int") == expected


def test_calendar_age_ignores_the_birthday(spark):
    expected = {date(1960, 12, 31): 65, date(2030, 1, 1): -5, None: None}
    assert (
        apply_to_values(
            spark,
            lambda birth_date: ages.calendar_age(birth_date, date(2025, 1, 1)),
            list(expected),
            "date",
        )
        == expected
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    expected = {
        date(2023, 2, 28): 70,
        date(2023, 3, 1): 71,
        date(2024, 2, 29): 72,
        date(1952, 2, 28): -1,
    }
    birth_date = F.lit(date(1952, 2, 29))
    assert (
        apply_to_values(
            spark,
            lambda as_of: ages.completed_years(birth_date, as_of),
            list(expected),
            "date",
        )
        == expected
    )


def test_day_of_week_is_zero_indexed_from_sunday(spark):
    expected = {date(2020, 3, 1): 0, date(2020, 3, 7): 6}
    assert apply_to_values(spark, dates.day_of_week, list(expected), "date") == expected


def test_normalize_code_is_idempotent(spark):
    expected = {
        " q473": "Q47.3",
        "U0712": "U07.12",
        "h33": "H33",
        "A12345": "A12345",
        "ñ01": "ñ01",
        "": "",
        None: None,
    }
    assert apply_to_values(spark, codes.normalize_code, list(expected)) == expected
    assert (
        apply_to_values(
            spark,
            lambda code: codes.normalize_code(codes.normalize_code(code)),
            list(expected),
        )
        == expected
    )


def test_disease_groups(spark):
    expected = {
        "B20": "A-B",
        "D04.8": "C-D",
        "Z99.12": "Z",
        "Q47": "other",
        "A1": None,
        "A01\n": None,
    }
    assert apply_to_values(spark, codes.disease_group, list(expected)) == expected


def test_fold_strips_precomposed_and_combining_accents(spark):
    expected = {
        " AÑO Común ": "ano comun",
        "An\u0303o": "ano",
        "Łódź": "łodz",
        "ﬁ": "ﬁ",
        "": "",
        None: None,
    }
    assert apply_to_values(spark, text.fold, list(expected)) == expected


def test_snake_case(spark):
    expected = {
        "OficinaOrigen": "oficina_origen",
        " Año  fiscal! ": "a_o_fiscal",
        "IDRef": "idref",
        "a__B": "a_b",
    }
    assert apply_to_values(spark, text.snake_case, list(expected)) == expected


def mutate_texts(seed_texts, fragments, num_mutations):
    rng = random.Random(1)
    results = set(seed_texts)
    for original in rng.choices(seed_texts, k=num_mutations):
        start = rng.randrange(len(original) + 1)
        end = start + rng.choice([0, 0, 1, 5, 99])
        results.add(original[:start] + rng.choice(fragments) + original[end:])
    return sorted(results)


def test_json_object_parsing_matches_strict_reference_parser(spark):
    def parse_with_stdlib(document):
        try:
            parsed = json.loads(document, parse_constant=int)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return None, None, None, None
        value = parsed.get("a")
        return (
            "a" in parsed,
            value if isinstance(value, str) else None,
            float(value) if type(value) in (int, float) else None,
            (
                [item for item in value if isinstance(item, str)]
                if isinstance(value, list)
                else None
            ),
        )

    def parse_with_spark(document):
        parsed = json_text.parse_object(document)
        value = json_text.value_at(parsed, "a")
        number = json_text.as_number_text(value).cast("double")
        return F.struct(
            json_text.has_key(parsed, "a"),
            json_text.as_string(value),
            number,
            json_text.as_strings(value),
        )

    seed_texts = [
        '{"a": "x\\"y\\\\", "b": {"a": 1, "a": 2}}',
        ' {"a": 1, "A": 2, "a": "l\\u00e1st"}\n',
        '{"a": "first", "\\u0061": -1.5}',
        '{"a": ["s", 1, null, "", ["t"], {"u": "v"}]}',
        '{"a": null}',
        '{"b": "😀"}',
        '{},{"end":0}]}',
        '{"a": "cut\n}',
        "[{}]",
    ]
    fragments = [
        "",
        '"',
        "\\",
        "'",
        ",",
        ":",
        "{",
        "}",
        "[",
        "]",
        "\n",
        " ",
        "0",
        "NaN",
        "true",
        "/**/",
        "{}",
        "\x00",
    ]
    documents = mutate_texts(seed_texts, fragments, 4000)
    assert apply_to_values(spark, parse_with_spark, documents) == {
        document: parse_with_stdlib(document) for document in documents
    }


def reference_split_records(file_text):
    records = []
    record = []
    field = ""
    state = "start"
    chars = list(file_text.removeprefix("\ufeff"))
    for char, next_char in zip([*chars, None], [*chars[1:], None, None]):
        if state == "quoted":
            if char is None:
                return None
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == '"':
            if state == "plain":
                return None
            field = field + ('"' if state == "closed" else "")
            state = "quoted"
        elif char == ";":
            record = [*record, field]
            field = ""
            state = "start"
        elif char in ("\n", None):
            if record or state != "start":
                records.append([*record, field])
            record, field, state = [], "", "start"
        elif (char, next_char) != ("\r", "\n"):
            if state == "closed":
                return None
            field, state = field + char, "plain"
    return records


def test_split_records_matches_reference_csv_parser(spark):
    seed_texts = [
        '\ufeffa;b\r\n"1;""x""\r\n";\\\n\n"";\n',
        "a\n \n\r\nb",
        '"a"',
        ";",
        '"😀"";";ñ\r',
    ]
    files = mutate_texts(
        seed_texts, ["", '"', '""', ";", "\n", "\r", "\r\n", " ", "\ufeff", ","], 3000
    )
    assert apply_to_values(spark, lambda file: split_records(file, ";"), files) == {
        file: reference_split_records(file) for file in files
    }


def test_long_inputs_do_not_overflow_regex_stack(spark):
    note = 'say "x"\n' * 100_000
    file_text = 'closure\n"' + note.replace('"', '""') + '"' + "\nrow" * 50_000
    records = apply_to_values(
        spark, lambda value: split_records(value, ";"), [file_text]
    )[file_text]
    assert (len(records), records[1]) == (50_002, [note])

    def extract_field(document):
        return json_text.as_string(
            json_text.value_at(json_text.parse_object(document), "a")
        )

    valid_json = json.dumps({"a": note})
    assert apply_to_values(spark, extract_field, [valid_json, valid_json[:-2]]) == {
        valid_json: note,
        valid_json[:-2]: None,
    }

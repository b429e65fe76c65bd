"""DuckDB SQL fragments that state the decoders' rules independently.

The DuckDB statements beside each job are built from these fragments;
tests run them with DuckDB over the same tables and compare the results
with what the Spark jobs return.
"""

from __future__ import annotations

CAR_FIELDS = [
    ("Name", "string"), ("Miles_per_Gallon", "double"), ("Cylinders", "bigint"),
    ("Displacement", "double"), ("Horsepower", "bigint"), ("Weight_in_lbs", "bigint"),
    ("Acceleration", "double"), ("Year", "string"), ("Origin", "string"),
]
BAND_FIELDS = [("id", "bigint"), ("name", "string"), ("hometown", "string"), ("year", "bigint")]
PLAYER_FIELDS = [("id", "bigint"), ("name", "string"), ("guitars", "bigint[]"), ("band", "bigint")]

_ALLOWED = {
    "string": "('VARCHAR')",
    "bigint": "('BIGINT', 'UBIGINT')",
    "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "bigint[]": "('ARRAY')",
}
_CAST = {"bigint": "BIGINT", "double": "DOUBLE", "bigint[]": "BIGINT[]"}


def valid_json(text: str) -> str:
    """``text`` when it is valid JSON, else null, so JSON functions never see bad input."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)"


def is_object(text: str) -> str:
    """True for a complete JSON object, false for anything else, blank included."""
    return f"coalesce(json_type({valid_json(text)}) = 'OBJECT', false)"


def json_kind(text: str, key: str) -> str:
    """The JSON type of member ``key`` of an object; null when absent or not an object."""
    path = f"'$.\"{key}\"'"
    return f"(CASE WHEN {is_object(text)} THEN json_type({valid_json(text)}, {path}) END)"


def json_field(text: str, key: str, kind: str) -> str:
    """A JSON member taken only when its JSON type suits ``kind``."""
    path = f"'$.\"{key}\"'"
    if kind == "string":
        value = f"json_extract_string({valid_json(text)}, {path})"
    else:
        value = f"TRY_CAST(json_extract({valid_json(text)}, {path}) AS {_CAST[kind]})"
    return f"(CASE WHEN {json_kind(text, key)} IN {_ALLOWED[kind]} THEN {value} END)"


def json_columns(text: str, fields, prefix: str = "") -> str:
    return ",\n       ".join(f'{json_field(text, k, t)} AS "{prefix}{k}"' for k, t in fields)


def json_wrong_type(text: str, key: str, kind: str) -> str:
    k = json_kind(text, key)
    return f"({k} IS NOT NULL AND {k} <> 'NULL' AND {k} NOT IN {_ALLOWED[kind]})"


def not_blank(text: str) -> str:
    return f"trim({text}, ' ') <> ''"


def strict_int(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END)"


def iso_date(text: str) -> str:
    d = f"TRY_CAST(try_strptime({text}, '%Y-%m-%d') AS DATE)"
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"AND year({d}) >= 1 THEN {d} END)")


def month_day_year(text: str) -> str:
    d = f"TRY_CAST(try_strptime({text}, '%b %d %Y') AS DATE)"
    return f"(CASE WHEN regexp_full_match({text}, '[A-Za-z]{{3}} [0-9]{{1,2}} [0-9]{{4}}') THEN {d} END)"


def decimal_number(text: str) -> str:
    t = f"trim({text}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({t} AS DOUBLE) END)")


def lenient_int(text: str) -> str:
    t = f"trim({text}, ' ' || chr(9))"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]*\\.[0-9]*') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || '0' || regexp_extract({t}, '^[+-]?([0-9]*)', 1) AS INTEGER) "
            f"WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)")


def person_select(text: str) -> str:
    """The eight person columns and ``decoded`` of colon-separated ``text``."""
    f = f"string_split({text}, ':')"
    return f"""{strict_int(f"{f}[1]")} AS id,
       {f}[2] AS firstName, {f}[3] AS middleName, {f}[4] AS lastName, {f}[5] AS gender,
       {iso_date(f"{f}[6]")} AS birthDate, {f}[7] AS ssn, {strict_int(f"{f}[8]")} AS salary,
       (len({f}) >= 8 AND {strict_int(f"{f}[1]")} IS NOT NULL AND {iso_date(f"{f}[6]")} IS NOT NULL
        AND {strict_int(f"{f}[8]")} IS NOT NULL) AS decoded"""


def price_select(text: str) -> str:
    f = f"string_split({text}, ',')"
    return f"""{f}[1] AS company, {month_day_year(f"{f}[2]")} AS date, {decimal_number(f"{f}[3]")} AS value,
       (len({f}) >= 3 AND {month_day_year(f"{f}[2]")} IS NOT NULL AND {decimal_number(f"{f}[3]")} IS NOT NULL) AS strict"""


def java_tokens(text: str) -> str:
    """Tokens of Java's ``split(" ")``: trailing empty tokens dropped."""
    return (f"(CASE WHEN {text} = '' THEN [''] WHEN rtrim({text}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({text}, ' '), ' ') END)")

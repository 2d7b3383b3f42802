"""JSON song records delivered as text lines.

``try_parse_json`` turns each line into a VARIANT once; every field is then
read with its JSON type checked (``schema_of_variant``), so a value of the
wrong type is recognised instead of silently cast.  Keys match with exact
case.  A JSON parser stops after the first value, so "exactly one object,
nothing after it" is checked by parsing the line wrapped in ``[...]`` as an
array under strict JSON options: trailing text makes the array invalid and a
second value makes it longer than one.  A line with a repeated key is not
accepted as an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a song record and the JSON kind each must have.
SONG_FIELD_KINDS = {
    "song_id": "string", "title": "string", "artist_id": "string", "artist_name": "string",
    "artist_location": "string", "duration": "number", "artist_latitude": "number",
    "artist_longitude": "number", "year": "integer", "num_songs": "integer",
}
SPARK_TYPE = {"string": "string", "number": "double", "integer": "int"}


STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def is_one_json_object(line: Column) -> Column:
    """True when the text is exactly one JSON object (strict JSON, no trailing data)."""
    as_array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>", STRICT_JSON)
    is_object = F.schema_of_variant(F.try_parse_json(line)).startswith("OBJECT")
    return F.coalesce((F.size(as_array) == 1) & is_object, F.lit(False))


def _kind_ok(type_name: Column, kind: str) -> Column:
    if kind == "string":
        return type_name == "STRING"
    if kind == "integer":
        return type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return (type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
            | type_name.startswith("DECIMAL"))


def parse_song_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_obj`` (line is one JSON object) and, per field, ``<f>`` (its value
    when present with the right kind, else NULL), ``<f>__present`` (key present
    with a non-null value) and ``<f>__ok`` (present and of the right kind)."""
    v = F.try_parse_json(F.col(line_col))
    df = lines.withColumn("_v", v).withColumn("_obj", is_one_json_object(F.col(line_col)))
    cols = []
    for name, kind in SONG_FIELD_KINDS.items():
        sub = F.variant_get(F.col("_v"), f"$.{name}", "variant")
        t = F.schema_of_variant(sub)
        present = sub.isNotNull() & ~F.is_variant_null(sub)
        ok = present & _kind_ok(t, kind)
        value = F.when(ok, F.try_variant_get(F.col("_v"), f"$.{name}", SPARK_TYPE[kind]))
        cols += [present.alias(f"{name}__present"), ok.alias(f"{name}__ok"), value.alias(name)]
    return df.select("*", *cols).drop("_v")

"""Classifying raw post payloads.

A payload is a valid post when, apart from surrounding white space, it is
exactly one strict JSON object (quoted names, no trailing content) in which
``text``, if present and not null, is a string or a number, and ``place``, if
present and not null, is an object. Unknown fields are ignored. An object that
repeats a name is malformed, since readers disagree on which value counts.

Spark's JSON readers stop after the first complete value and ignore what
follows, so "exactly one value" is checked by parsing the payload inside two
different wrappers: as the only element of an array and as the value of an
object member. Trailing content, or a bracket that closes one wrapper early,
breaks at least one of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a payload is set aside, in the order they are tested.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_SCHEMA = "schema"

# Variant schema names of JSON values allowed for ``text`` and ``place``.
_TEXT_TYPES = r"^(STRING|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\)|VOID)$"
# JSON tokens, once escapes other than \uXXXX are gone: a name with its colon, a text, a bracket, or a number or word.
_JSON_TOKEN = r'"[^"]*"(?:\s*:)?|[{}\[\]]|[^\s"{}\[\],:]+'
# The name of the field, whose letters may be written as escapes.
_TEXT_NAME = r'^"(t|\\u0074)(e|\\u0065)(x|\\u0078)(t|\\u0074)"\s*:$'
# Only the start of an object's type is tested: its field names can hold anything.
_PLACE_TYPES = r"^(OBJECT<|VOID$)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_payload(payload: Column | str) -> Column:
    """VARIANT of a payload that is exactly one JSON object, else NULL."""
    p = _col(payload)
    as_element = F.json_array_length(F.concat(F.lit("["), p, F.lit("]")))
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), p, F.lit("}")))
    single_object = p.rlike(r"^\s*\{") & (as_element == 1) & as_member.isNotNull()
    return F.when(single_object, F.try_parse_json(p))


def payload_types(parsed: Column | str) -> dict[str, Column]:
    """Variant schema names of ``text`` and ``place`` (NULL when absent)."""
    v = _col(parsed)
    return {
        "text_type": F.schema_of_variant(F.variant_get(v, "$.text", "variant")),
        "place_type": F.schema_of_variant(F.variant_get(v, "$.place", "variant")),
    }


def payload_reason(payload: Column | str, parsed: Column | str, text_type: Column | str,
                   place_type: Column | str) -> Column:
    """Why a payload is not a valid post: 'null', 'empty', 'malformed', 'schema'; NULL when valid.

    ``parsed`` is :func:`parsed_payload` and the types are :func:`payload_types`
    of it, each computed once in an earlier projection.
    """
    p, v, tt, pt = _col(payload), _col(parsed), _col(text_type), _col(place_type)
    text_ok = tt.isNull() | tt.rlike(_TEXT_TYPES)
    place_ok = pt.isNull() | pt.rlike(_PLACE_TYPES)
    return (
        F.when(p.isNull(), F.lit(REASON_NULL))
        .when(p.rlike(r"^\s*$"), F.lit(REASON_EMPTY))
        .when(v.isNull(), F.lit(REASON_MALFORMED))
        .when(~(text_ok & place_ok), F.lit(REASON_SCHEMA))
    )


def _as_written(payload: Column) -> Column:
    """The text of a numeric top-level ``text`` field as it stands in the payload, such as 1e3 or 1.50.

    Spark's JSON functions normalise numbers, so the payload's tokens are followed down
    to the one after that name, outside of any inner object.
    """
    found = F.regexp_extract_all(F.regexp_replace(payload, r"\\[^u]", "_"), F.lit(_JSON_TOKEN), F.lit(0))

    def step(at: Column, token: Column) -> Column:
        deeper = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct((at.depth + deeper).alias("depth"),
                        ((at.depth == 1) & token.rlike(_TEXT_NAME)).alias("named"),
                        F.when(at.named, token).otherwise(at.number).alias("number"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("named"), F.lit(None).cast("string").alias("number"))
    return F.aggregate(found, start, step, lambda at: at.number)


def post_fields(payload: Column | str, parsed: Column | str, text_type: Column | str) -> dict[str, Column]:
    """``text`` (a number becomes its JSON text: 5 gives '5') and ``country_code`` of a parsed post."""
    v = _col(parsed)
    text = F.variant_get(v, "$.text", "string")
    return {
        "text": F.when(_col(text_type).isin("STRING", "VOID"), text).otherwise(_as_written(_col(payload))),
        "country_code": F.variant_get(v, "$.place.country_code", "string"),
    }

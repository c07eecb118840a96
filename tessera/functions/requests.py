"""Prediction request bodies: JSON objects with an ``instances`` list of numeric vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSTANCES_SCHEMA = "instances ARRAY<ARRAY<DOUBLE>>, _unreadable STRING"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false",
                 "columnNameOfCorruptRecord": "_unreadable"}


def one_value(text: Column) -> Column:
    """Whether a text holds one JSON value and nothing after it.

    A parser stops at the end of the first value, so the text is placed inside arrays that have the
    expected lengths only if it is one value.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("[["), text, F.lit("],0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def parse_request(body: Column | str, width: int) -> Column:
    """``struct(instances, reason)``: the parsed instances of a valid body, or NULL instances and
    the reason of the rejection.

    A body is valid when it is a JSON object whose ``instances`` is a non-empty array of arrays of
    exactly ``width`` numbers. White space and other keys do not matter. One bad instance rejects
    the whole request. Each body is parsed once; the parser's corrupt-record column flags text that
    is not JSON or holds values of the wrong type. Reasons: ``null_body``, ``malformed_json``,
    ``missing_instances``, ``empty_instances``, ``bad_instance``.
    """
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(b, INSTANCES_SCHEMA, PARSE_OPTIONS)
    instances = parsed["instances"]
    good_instance = F.forall(instances, lambda v: v.isNotNull() & (F.size(v) == F.lit(width))
                             & F.forall(v, lambda x: x.isNotNull()))
    reason = (F.when(b.isNull(), F.lit("null_body"))
              .when(parsed.isNull() | parsed["_unreadable"].isNotNull() | ~one_value(b), F.lit("malformed_json"))
              .when(instances.isNull(), F.lit("missing_instances"))
              .when(F.size(instances) == F.lit(0), F.lit("empty_instances"))
              .when(~good_instance, F.lit("bad_instance")))
    return F.struct(F.when(reason.isNull(), instances).alias("instances"), reason.alias("reason"))

"""Conform loosely typed records to a declared schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderloom.functions.text_forms import (
    try_cast_to_type,
    parse_json_object,
    parse_text,
)
from orderloom.model.declarations import Field
from orderloom.operators.rules import REJECT_REASON, exceeds_max_length


def _default_value(field: Field) -> Column:
    return F.expr(field.default or "NULL").cast(field.type)


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast ``fields`` to their declared types and record the first invalid field in ``reject_reason``.

    Strings are parsed strictly and numbers are rounded to the declared scale. A field is invalid if it cannot be
    parsed, exceeds its precision or length, or is required but null. Defaults apply to columns missing from
    ``df``, but not to explicit nulls. Other columns pass through unchanged.
    """
    typed_columns, reject_reasons = {}, []
    for field in fields:
        raw_value = F.col(field.name)
        if field.name not in df.columns:
            raw_value = value = _default_value(field)
        elif isinstance(df.schema[field.name].dataType, StringType):
            value = parse_text(raw_value, field.type)
        else:
            value = try_cast_to_type(raw_value, field.type)
        is_invalid = (
            value.isNull() & raw_value.isNotNull() if field.optional else value.isNull()
        )
        typed_columns[field.name] = value
        reject_reasons.append(
            F.when(is_invalid | exceeds_max_length(field, value), field.name)
        )
    return df.withColumns({**typed_columns, REJECT_REASON: F.coalesce(*reject_reasons)})


def conform_payloads(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Apply ``conform_to_schema`` to messages, extracting fields that have no column from the JSON ``payload``.

    The reject reason is ``payload`` if the payload is not a single complete JSON object. Unknown keys are ignored.
    """
    # Wrap the parse in a generator (explode) so it runs once per record, however many filters reference its fields.
    parsed = messages.withColumn(
        "_record", F.explode(F.array(parse_json_object(F.col("payload"))))
    )
    record = F.col("_record")
    payload_columns = {
        field.name: F.when(
            F.map_contains_key(record, field.name), record[field.name]
        ).otherwise(_default_value(field).cast("string"))
        for field in fields
        if field.name not in messages.columns
    }
    conformed = conform_to_schema(parsed.withColumns(payload_columns), fields)
    reject_reason = F.when(record.isNull(), "payload").otherwise(F.col(REJECT_REASON))
    return conformed.withColumn(REJECT_REASON, reject_reason).drop("_record")

"""JSON in and out: request bodies and the API's response body.

Decoding: ``from_json`` into a string field rewrites a bare JSON number
through a double (``999999999999999.9999`` comes back as ``1.0E15``), so a
bare amount is first wrapped in quotes with a regular expression, which
keeps its literal characters. Parsing is strict: no single quotes, no NaN,
and anything but one JSON object (empty text, ``null``, an array, trailing
text) is malformed.

Encoding: ``to_json`` with nulls kept, four-decimal amounts (the
``decimal(19,4)`` scale) and UTC instants with six fraction digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BODY_SCHEMA = "body array<struct<merchantId:string,amount:string,currency:string>>, seal string, _corrupt string"
_STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}
# The letters of "amount", each plain or as a \u escape.
_AMOUNT_KEY = "".join(rf"(?:{c}|\\u00{ord(c) >> 4}(?i:{ord(c) & 15:x}))" for c in "amount")
# A bare JSON number as the value of "amount", quoted so its text survives.
_BARE_AMOUNT = (
    rf'("{_AMOUNT_KEY}"[ \t\r\n]*:[ \t\r\n]*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    r"(?=[ \t\r\n]*[,}])"
)
# One object, optionally surrounded by JSON whitespace.
_OBJECT_SHAPE = r"\A[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*\z"


def parse_body(body: Column) -> Column:
    """The strictly parsed body, as the one element of ``body`` if the text is one object and nothing else.

    The parser ignores what follows the first complete value. So the body is
    put into an array, and a seal that no body can contain, its own hash,
    comes after: text behind the object either breaks the syntax, adds an
    element, or leaves the seal unread.
    """
    quoted = F.regexp_replace(body, _BARE_AMOUNT, '$1"$2"')
    wrapped = F.concat(F.lit('{"body":['), quoted, F.lit('],"seal":"'), F.md5(body), F.lit('"}'))
    return F.from_json(wrapped, _BODY_SCHEMA, _STRICT)


def is_object_shaped(body: Column) -> Column:
    """True when the text is one brace-delimited object, give or take JSON whitespace."""
    return F.coalesce(body.rlike(_OBJECT_SHAPE), F.lit(False))


def body_fields(body: Column, parsed: Column, shaped: Column) -> tuple[Column, Column, Column, Column]:
    """(merchant_id, amount text, currency, malformed) from a parsed body.

    ``parsed`` and ``shaped`` should be columns already computed by
    ``parse_body`` and ``is_object_shaped``, so the body is parsed once per row.
    """
    one = F.get(parsed["body"], F.lit(0))
    sealed = F.coalesce((F.size(parsed["body"]) == 1) & (parsed["seal"] == F.md5(body)), F.lit(False))
    malformed = body.isNull() | ~shaped | ~sealed | one.isNull() | parsed["_corrupt"].isNotNull()
    fields = [F.when(~malformed, one[name]) for name in ("merchantId", "amount", "currency")]
    return fields[0], fields[1], fields[2], malformed


_RESPONSE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def response_json(order_no: Column, merchant_id: Column, amount: Column, currency: Column,
                  status: Column, created_at: Column) -> Column:
    """The compact response body: orderNo, merchantId, amount, currency, status, createdAt."""
    fields = F.struct(
        order_no.alias("orderNo"),
        merchant_id.alias("merchantId"),
        amount.cast("decimal(19,4)").alias("amount"),
        currency.alias("currency"),
        status.alias("status"),
        created_at.alias("createdAt"),
    )
    return F.to_json(fields, _RESPONSE_OPTIONS)

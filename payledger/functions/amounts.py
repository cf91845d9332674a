"""Money parsing: decimal text to exact ``decimal(19,4)`` without floats.

A plain cast rounds silently (``10.00005`` becomes ``10.0001``) and throws on
bad text under ANSI mode, so the text is inspected first: its grammar, its
sign, and how many integer and fraction digits it needs once any exponent is
applied. Digits are counted the way ``java.math.BigDecimal`` counts them:
leading zeros are not significant, trailing zeros are, so ``10.00000`` needs
five fraction digits and ``1e3`` four integer digits.

Everything here is a column expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger.schemas import MONEY, TOTAL

MAX_INTEGER_DIGITS = 15
MAX_FRACTION_DIGITS = 4

# Optional sign, digits with an optional point (at least one digit in all),
# optional exponent; nothing else, not even blanks.
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_MANTISSA = r"\A[+-]?([0-9]*)\.?([0-9]*)"
_EXPONENT = r"[eE]([+-]?[0-9]+)\z"
# No text is long enough for its digits to make up for an exponent beyond this.
_EXPONENT_LIMIT = 10**18


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number (null stays null)."""
    return text.rlike(DECIMAL_TEXT)


def _exponent(text: Column) -> Column:
    raw = F.regexp_extract(text, _EXPONENT, 1)
    digits = F.regexp_replace(raw, r"\A[+-]?0*", "")
    value = F.when(raw == "", F.lit(0)).otherwise(raw.try_cast("bigint"))
    negative = raw.startswith("-")
    huge = F.length(digits) > 18
    clamped = F.when(huge, F.when(negative, -_EXPONENT_LIMIT).otherwise(_EXPONENT_LIMIT))
    return F.least(F.greatest(F.coalesce(clamped, value), F.lit(-_EXPONENT_LIMIT)), F.lit(_EXPONENT_LIMIT))


def digit_counts(text: Column) -> tuple[Column, Column, Column]:
    """(integer digits, fraction digits, is zero) of a decimal text.

    Integer digits are precision minus scale of the equivalent BigDecimal,
    fraction digits its scale when positive.
    """
    int_part = F.regexp_extract(text, _MANTISSA, 1)
    frac_part = F.regexp_extract(text, _MANTISSA, 2)
    significant = F.regexp_replace(F.concat(int_part, frac_part), r"\A0+", "")
    is_zero = significant == ""
    precision = F.when(is_zero, F.lit(1)).otherwise(F.length(significant)).cast("bigint")
    scale = F.length(frac_part).cast("bigint") - _exponent(text)
    integer_digits = precision - scale
    fraction_digits = F.greatest(scale, F.lit(0))
    return integer_digits, fraction_digits, is_zero


def too_many_digits(text: Column) -> Column:
    """More than 15 integer or 4 fraction digits after applying the exponent."""
    integer_digits, fraction_digits, _ = digit_counts(text)
    return (integer_digits > MAX_INTEGER_DIGITS) | (fraction_digits > MAX_FRACTION_DIGITS)


def is_not_positive(text: Column) -> Column:
    """Zero or negative, judged on the text so no rounding can hide it."""
    _, _, is_zero = digit_counts(text)
    return is_zero | text.startswith("-")


def rounded_amount(text: Column) -> Column:
    """The value rounded half away from zero to 4 places, as the column stores it.

    Null when the text is not a number or the rounded value needs more than
    15 integer digits. Digits and exponent are judged together, so ``1``
    with a hundred zeros and ``e-100`` is one.
    """
    integer_digits, _, is_zero = digit_counts(text)
    tiny = integer_digits < -MAX_FRACTION_DIGITS  # below 0.00001
    huge = integer_digits > MAX_INTEGER_DIGITS
    wide = text.try_cast(TOTAL)
    in_range = wide.isNotNull() & (F.abs(wide) < F.lit(10**MAX_INTEGER_DIGITS).cast(TOTAL))
    return (
        F.when(~is_decimal_text(text), F.lit(None).cast(MONEY))
        .when(is_zero | tiny, F.lit(0).cast(MONEY))
        .when(huge, F.lit(None).cast(MONEY))
        .when(in_range, wide.cast(MONEY))
    )


def amount_tests(text: Column) -> Column:
    """A struct of the text's tests: ``number``, ``integer_digits``, ``fraction_digits``, ``zero``.

    Meant to be computed once per row (see ``with_amount_tests``) and read
    by the rules, rather than repeated inside each rule.
    """
    integer_digits, fraction_digits, is_zero = digit_counts(text)
    return F.struct(
        is_decimal_text(text).alias("number"),
        integer_digits.alias("integer_digits"),
        fraction_digits.alias("fraction_digits"),
        is_zero.alias("zero"),
    )


def with_amount_tests(df, col: str, out: str = "_tests"):
    """Adds ``out``, the ``amount_tests`` of ``col``, evaluated once per row.

    The struct comes out of a one-element ``inline`` generator. A filter on a
    derived column cannot be pushed below a generator's output, so the
    regular expressions are never copied into later filters.
    """
    return df.select("*", F.inline(F.array(F.struct(amount_tests(F.col(col)).alias(out)))))


def parse_amounts(df, col: str = "amount", mode: str = "strict"):
    """Text to exact money, with a reason when refused.

    Adds ``amount_text`` (the input unchanged), replaces ``col`` with the
    ``decimal(19,4)`` value and adds ``reason``: null when parsed, else
    ``missing`` (null text), ``not_a_number`` or ``too_many_digits``.
    ``strict`` refuses anything that would need rounding; ``round`` rounds
    extra fraction digits half away from zero, as the ledger column does.
    """
    if mode not in ("strict", "round"):
        raise ValueError(f"mode must be 'strict' or 'round', not {mode!r}")
    tested = with_amount_tests(df, col)
    text, t = F.col(col), F.col("_tests")
    fits = (t["integer_digits"] <= MAX_INTEGER_DIGITS) & (t["fraction_digits"] <= MAX_FRACTION_DIGITS)
    if mode == "strict":
        value = F.when(t["number"] & fits, text.try_cast(MONEY))
    else:
        value = rounded_amount(text)
    valued = tested.withColumn("_value", value)
    reason = (
        F.when(text.isNull(), F.lit("missing"))
        .when(~t["number"], F.lit("not_a_number"))
        .when(F.col("_value").isNull(), F.lit("too_many_digits"))
    )
    others = [F.col(c) for c in df.columns if c != col]
    return valued.select(*others, text.alias("amount_text"), F.col("_value").alias(col), reason.alias("reason"))

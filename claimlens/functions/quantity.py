"""Resource quantities such as ``512Mi``, ``1.5Gi``, ``12e6`` or ``100m`` as bytes.

A quantity is a decimal number with an optional decimal exponent (``e6``)
or an optional suffix. Binary suffixes ``Ki`` .. ``Ei`` are powers of 1024,
decimal suffixes ``k``, ``M``, ``G``, ``T``, ``P``, ``E`` powers of 1000 and
``m`` is one thousandth. The value is rounded up to whole bytes. The digits are
taken as a whole number and scaled by whole powers of ten, so that nothing is
rounded on the way; digits and binary factor together may have 38 places.
What has more bytes than a long can hold gives null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix multipliers of the quantity notation.
_SUFFIX_MULTIPLIER = {
    "Ki": 1024,
    "Mi": 1024**2,
    "Gi": 1024**3,
    "Ti": 1024**4,
    "Pi": 1024**5,
    "Ei": 1024**6,
    "k": 1000,
    "M": 1000**2,
    "G": 1000**3,
    "T": 1000**4,
    "P": 1000**5,
    "E": 1000**6,
}

_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?:[eE]([+-]?[0-9]+))?(Ki|Mi|Gi|Ti|Pi|Ei|k|M|G|T|P|E|m)?\s*$"

_WHOLE = "decimal(38,0)"
_FAR = 1000


def _ten_to(power: Column) -> Column:
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), power)).try_cast(_WHOLE)


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once, however often it is mentioned.

    Written out, each mention repeats the whole expression, and mentions within
    mentions make plans of hundreds of kilobytes.
    """
    return F.transform(F.array(value), then)[0]


def _scale(part: Column) -> Column:
    """Digits (with the binary factor) and power of ten of a quantity's parts."""
    # beyond these bounds every value but 0 is too large for a byte count, or next to nothing
    exponent = part["exponent"]
    far = F.when(exponent == "", 0).when(exponent.startswith("-"), -_FAR).otherwise(_FAR)
    exponent = F.greatest(F.lit(-_FAR), F.least(F.lit(_FAR), F.coalesce(exponent.try_cast("int"), far)))
    suffix, number = part["suffix"], part["number"]
    factor, power = F.lit(1), F.when(suffix == "m", -3).otherwise(0)
    for name, size in _SUFFIX_MULTIPLIER.items():
        if name.endswith("i"):
            factor = F.when(suffix == name, F.lit(size)).otherwise(factor)
        else:
            power = F.when(suffix == name, F.lit(len(str(size)) - 1)).otherwise(power)
    fraction = F.regexp_extract(number, r"\.([0-9]*)", 1)
    digits = F.try_multiply(F.replace(number, F.lit("."), F.lit("")).try_cast(_WHOLE), factor.cast("decimal(19,0)"))
    return F.struct(digits.alias("digits"), (power + exponent - F.length(fraction)).alias("power"))


def _rounded_up(scaled: Column) -> Column:
    digits, power = scaled["digits"], scaled["power"]
    up = F.try_multiply(digits, _ten_to(power)).try_cast("long")
    below = _ten_to(-power)
    part = digits % below
    down = ((digits - part) / below).try_cast("long") + F.when(part > 0, 1).otherwise(0)
    tiny = F.when(digits > 0, 1).otherwise(0)
    return F.when(digits == 0, 0).when(power >= 0, up).when(power < -37, tiny).otherwise(down).cast("long")


def quantity_to_bytes(q: Column, absent: int = 0) -> Column:
    """Bytes of a quantity string, rounded up; ``absent`` when q is null.

    Text that is not a quantity gives null.
    """
    names = ("number", "exponent", "suffix")
    parts = F.struct(*[F.regexp_extract(q, _PATTERN, i).alias(name) for i, name in enumerate(names, 1)])
    as_long = _given(_given(parts, _scale), _rounded_up)
    return F.when(q.isNull(), F.lit(absent).cast("long")).when(q.rlike(_PATTERN), as_long)

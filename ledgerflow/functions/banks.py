"""Bank codes and their names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Desconhecido"

# The five accepted bank codes (three-digit text) and their display names.
BANK_NAMES = {
    "001": "Banco do Brasil",
    "237": "Bradesco",
    "104": "Caixa Econômica Federal",
    "341": "Itaú Unibanco",
    "033": "Santander",
}

ACCEPTED_CODES = list(BANK_NAMES)
ACCEPTED_NAMES = list(BANK_NAMES.values()) + [UNKNOWN]


def _name_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(BANK_NAMES.items())])


def bank_name(code: Column) -> Column:
    """The bank name of an exact code text; any other text, and null, give ``Desconhecido``.

    No trimming or padding: ' 237', '1' and '2370' are unknown.
    """
    return F.coalesce(F.try_element_at(_name_map(), code), F.lit(UNKNOWN))


def normalize_bank_code(code: Column, pad: bool = False) -> Column:
    """Code as text.  With ``pad``, codes shorter than 3 characters get leading zeros;
    longer codes are left alone (left-padding would cut '2370' to the real '237')."""
    text = code.cast("string")
    if not pad:
        return text
    return F.when(F.length(text) < 3, F.lpad(text, 3, "0")).otherwise(text)

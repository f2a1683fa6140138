"""Taxpayer-number (CPF) rules: shape checks and the display mask."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anywhere in the text: three digits, dot, three digits, dot, three digits, dash, two digits.
CPF_DIGIT_PATTERN = r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"
# The same shape and nothing else.
CPF_EXACT_PATTERN = "^" + CPF_DIGIT_PATTERN + r"\z"

NULL_MASK = "None.***.***-**"


def has_cpf_length(cpf: Column) -> Column:
    """True when the text is exactly 14 characters; null stays null (so filters drop it)."""
    return F.length(cpf) == 14


def has_cpf_punctuation(cpf: Column) -> Column:
    """True when the text holds a '.' and a '-' anywhere."""
    return cpf.contains(".") & cpf.contains("-")


def is_well_formed_cpf(cpf: Column) -> Column:
    """True for exactly ``ddd.ddd.ddd-dd`` in ASCII digits."""
    return cpf.rlike(CPF_EXACT_PATTERN)


def contains_cpf_pattern(cpf: Column) -> Column:
    """True when the digit pattern occurs somewhere in the text (unanchored)."""
    return cpf.rlike(CPF_DIGIT_PATTERN)


def mask_cpf(cpf: Column) -> Column:
    """First 3 characters, '.***.***-', then the last 2 when the text has at least 11
    characters, else '**'.  Null becomes the literal text ``None.***.***-**``.

    Apply once: masking a masked value changes it again.
    """
    head = F.substring(cpf, 1, 3)
    tail = F.when(F.length(cpf) >= 11, F.substring(cpf, -2, 2)).otherwise(F.lit("**"))
    return F.when(cpf.isNull(), F.lit(NULL_MASK)).otherwise(
        F.concat(head, F.lit(".***.***-"), tail)
    )

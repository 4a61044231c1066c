"""Strict JSON object parsing and numeric conversion of ``variant`` values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_DECIMAL_PATTERN = (
    r"^[ \t\r\n]*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)[ \t\r\n]*+\z"
)


def parse_strict_object(json_col: str, object_type: str, sentinel_key: str) -> Column:
    """Return a one-element array: the parsed object if ``json_col`` is exactly one strict JSON object, else null.

    ``from_json`` stops at the end of the first value, so it accepts trailing text. To detect this,
    the input is parsed as the first element of an array, followed by a sentinel that holds the input's
    hash under ``sentinel_key``. The parser only reaches the sentinel if there is no trailing text.
    """
    checksum = f"CAST(xxhash64({json_col}) AS string)"
    wrapped_json = (
        f"""concat('[', {json_col}, ',{{"{sentinel_key}":"', {checksum}, '"}}]')"""
    )
    return F.expr(f"""transform(
            array(from_json({wrapped_json}, 'array<{object_type}>', {_STRICT_OPTIONS})),
            parts -> IF(size(parts) = 2 AND CAST(get(parts, 1)['{sentinel_key}'] AS string) = {checksum},
                        get(parts, 0), NULL))""")


def _finite_or_null(number: str) -> str:
    """Map non-finite values to null, evaluating the input only once: ``x % inf`` is ``x`` if finite, else NaN."""
    return f"nanvl({number} % double('inf'), NULL)"


def _is_number(value: str) -> str:
    return f"substring_index(schema_of_variant({value}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"


def _lenient_number(value: str) -> str:
    numeric_text = (
        f"nullif(regexp_extract(CAST({value} AS string), r'{_DECIMAL_PATTERN}'), '')"
    )
    return f"IF(schema_of_variant({value}) = 'STRING', double({numeric_text}), try_cast({value} AS double))"


def strict_double(value: str) -> Column:
    """Cast a finite JSON number to double; return null for anything else."""
    return F.expr(
        f"IF({_is_number(value)}, {_finite_or_null(f'try_cast({value} AS double)')}, NULL)"
    )


def strict_int(value: str) -> Column:
    """Cast an integral JSON number (7 or 7.0) that fits in 64 bits to bigint; return null for anything else."""
    return F.expr(f"""CASE
            WHEN schema_of_variant({value}) = 'BIGINT' THEN CAST({value} AS bigint)
            WHEN {_is_number(value)} AND try_cast({value} AS double) % 1 = 0
                AND try_cast({value} AS decimal(38, 18)) % 1 = 0
            THEN try_cast(try_cast({value} AS decimal(20, 0)) AS bigint)
        END""")


def lenient_double(value: str) -> Column:
    """Coerce a JSON number, boolean or numeric string to a finite double; return null for anything else."""
    return F.expr(_finite_or_null(_lenient_number(value)))


def lenient_int(value: str) -> Column:
    """Like :func:`lenient_double`, but truncate toward zero and return null on 64-bit overflow."""
    return F.expr(f"try_cast(nullif({_lenient_number(value)}, {2**63}D) AS bigint)")


def is_blank(value: str) -> Column:
    """Return whether a value is missing, JSON null, or an empty or whitespace-only string."""
    return F.expr(rf"coalesce(CAST({value} AS string) RLIKE r'(?U)^\s*+\z', true)")

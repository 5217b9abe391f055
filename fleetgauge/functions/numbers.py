"""Range checks, rounding and number formatting. Following Spark semantics, NaN is greater than any other number."""

from collections.abc import Sequence

from fleetgauge.functions.columns import any_of
from fleetgauge.schema import Limits

# Below this magnitude, floating-point arithmetic rounds as accurately as Spark's much slower decimal rounding.
_FAST_ROUND_LIMIT = "1e5"
# (0.005 + 0.5e-9) * 100: combines rounding to 9 decimals and then to 2 in a single step.
_HALF_UP_OFFSET = "0.50000005D"


def is_finite(value: str) -> str:
    return f"(abs({value}) < double('Infinity'))"


def outside(value: str, limits: Limits) -> str:
    """Check whether the value is out of range. Never true for null."""
    bounds = {"<": limits.low, ">": limits.high}
    return any_of(
        f"{value} {op} double('{float(bound)}')"
        for op, bound in bounds.items()
        if bound is not None
    )


def clamp(value: str, low: float, high: float) -> str:
    """Clamp the value to [low, high], treating null as 0."""
    return f"least(greatest(coalesce({value}, 0D), {low}D), {high}D)"


def round_for_comparison(value: str) -> str:
    """Round to 9 decimals, so that results which differ only by floating-point error compare equal."""
    return f"IF(abs({value}) < {_FAST_ROUND_LIMIT}, rint(({value}) * 1e9) / 1e9 + 0D, round({value}, 9))"


def round_for_display(value: str) -> str:
    """Round to 9 decimals and then to 2, with ties away from zero, so that 1.005 gives 1.01."""
    return f"IF(abs({value}) < {_FAST_ROUND_LIMIT}, {_round_fast(value)}, {_round_general(value)})"


def format_numbers(values: Sequence[str], terminator: str) -> str:
    """Round and format values as plain decimals without trailing zeros, such as '60', '-0.5', 'nan' or 'infinity'.

    Each value is followed by `terminator`. Nulls are skipped.
    """
    fast_path = f"CAST(array({', '.join(map(_round_fast, values))}) AS array<string>)"
    fallback = f"""transform(array({", ".join(f"double({value})" for value in values)}), number ->
        CASE WHEN abs(number) < {_FAST_ROUND_LIMIT} THEN string({_round_fast("number")})
        WHEN {is_finite("number")} THEN format_number({_round_general("number")}, '0.##')
        ELSE lower(string(number)) END)"""
    # Typical rows take the fast path, which uses codegen; Spark has to interpret the fallback.
    formatted = f"IF(greatest(0D, {', '.join(f'abs({value})' for value in values)}) < {_FAST_ROUND_LIMIT}, {fast_path}, {fallback})"
    return f"replace(concat_ws('{terminator}', {formatted}, ''), '.0{terminator}', '{terminator}')"


def _round_fast(value: str) -> str:
    # Adding zero turns -0.0 into 0.0.
    return f"signum({value}) * floor(abs({value}) * 100 + {_HALF_UP_OFFSET}) / 100 + 0D"


def _round_general(value: str) -> str:
    return f"round(round({value}, 9), 2)"

"""SQL expressions for normalizing the string fields of raw readings."""

from fleetgauge.functions.columns import sql_string_literals
from fleetgauge.schema import PARAMETERS


def title_case(text: str) -> str:
    """Trim outer spaces and capitalize each word, including non-ASCII words: ' north-EAST' becomes 'North-east'."""
    # The explicit null check lets Catalyst push a later IS NOT NULL filter down to the scan.
    return f"IF({text} IS NOT NULL, coalesce(initcap(trim({text})), ''), NULL)"


def normalize_parameter(parameter: str) -> str:
    """Title-case a parameter name. Most names are already canonical and skip the expensive case conversion."""
    return f"IF({parameter} IN ({sql_string_literals(PARAMETERS)}), {parameter}, initcap(trim({parameter})))"


def normalize_status(status: str) -> str:
    """Normalize a status to GOOD or BAD, ignoring case and padding. Anything else, including null, is UNKNOWN."""
    return f"""CASE WHEN {status} = 'Good' OR upper(trim({status})) = 'GOOD' THEN 'GOOD'
        WHEN upper(trim({status})) = 'BAD' THEN 'BAD' ELSE 'UNKNOWN' END"""

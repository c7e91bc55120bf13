"""Column expressions used by the operators; all stay inside Catalyst."""

from epochlens.functions.text import (
    channel_fields,
    first_bad_field,
    parse_values,
    split_fields,
    strip_final_cr,
    subject_of,
)
from epochlens.functions.compare import exceeds

__all__ = [
    "channel_fields",
    "exceeds",
    "first_bad_field",
    "parse_values",
    "split_fields",
    "strip_final_cr",
    "subject_of",
]

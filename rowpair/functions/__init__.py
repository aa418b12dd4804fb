"""Column expressions used by the operators."""
from rowpair.functions.text import (
    BOM,
    CONTROL_AND_SPACE,
    csv_fields,
    drop_reason,
    field_at,
    file_name_of,
    folder_of,
    header_names,
    is_csv_name,
    key_at,
    strip_bom,
    strip_final_cr,
    trim_key,
    utf8_length,
)

__all__ = [
    "BOM",
    "CONTROL_AND_SPACE",
    "csv_fields",
    "drop_reason",
    "field_at",
    "file_name_of",
    "folder_of",
    "header_names",
    "is_csv_name",
    "key_at",
    "strip_bom",
    "strip_final_cr",
    "trim_key",
    "utf8_length",
]

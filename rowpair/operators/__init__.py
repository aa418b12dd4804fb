"""DataFrame operators: sampling, header and key discovery, keying and joins."""

from rowpair.operators.joins import (
    RankedRight,
    attach_partners,
    cogroup_by_key,
    concat_rows,
    drop_matched,
    expand_copies,
    join_unique,
    keep_matched,
    random_match_join,
    rank_right,
)
from rowpair.operators.keys import classify_lines, extract_key, filter_valid_keys
from rowpair.operators.sampling import sample_any
from rowpair.operators.schema import (
    HeaderError,
    discover_header,
    discover_join_key,
    folder_headers,
    join_key_of,
)
from rowpair.operators.sizing import bounded_broadcast

__all__ = [
    "HeaderError",
    "RankedRight",
    "attach_partners",
    "bounded_broadcast",
    "classify_lines",
    "cogroup_by_key",
    "concat_rows",
    "discover_header",
    "discover_join_key",
    "drop_matched",
    "expand_copies",
    "extract_key",
    "filter_valid_keys",
    "folder_headers",
    "join_unique",
    "join_key_of",
    "keep_matched",
    "random_match_join",
    "rank_right",
    "sample_any",
]

"""Column expressions: rich text, polymorphic values, timestamps."""

from tracklake.functions.json_values import (
    display_key,
    display_value,
    is_missing,
    number_text,
    option_value,
    rich_text,
    rich_text_if_doc,
    truthy_id,
    value_text,
)
from tracklake.functions.times import (
    as_of_literal,
    days_between,
    local_date,
    offset_date,
    seconds_between,
    unit_diff,
    utc_timestamp,
)

__all__ = [
    "as_of_literal",
    "days_between",
    "display_key",
    "display_value",
    "is_missing",
    "local_date",
    "number_text",
    "offset_date",
    "option_value",
    "rich_text",
    "rich_text_if_doc",
    "seconds_between",
    "truthy_id",
    "unit_diff",
    "utc_timestamp",
    "value_text",
]

"""Column expressions: all built-in Spark functions, so they stay in codegen."""

from lakeshelf.functions.arrays import (
    discounted, element, field_of_lines, first_line, lines_where, line_sum,
)
from lakeshelf.functions.email import (
    email_domain, get_url, register_email_functions, site_type, store_email_functions,
)
from lakeshelf.functions.json_paths import complete_json, json_field, parse_json_text
from lakeshelf.functions.time import (
    epoch_to_timestamp, month_start, utc_day, utc_midnight, utc_midnight_of_epoch,
)

__all__ = [
    "discounted", "element", "field_of_lines", "first_line", "lines_where", "line_sum",
    "email_domain", "get_url", "register_email_functions", "site_type", "store_email_functions",
    "complete_json", "json_field", "parse_json_text",
    "epoch_to_timestamp", "month_start", "utc_day", "utc_midnight", "utc_midnight_of_epoch",
]

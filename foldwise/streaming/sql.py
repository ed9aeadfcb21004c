"""DuckDB reference query used by the tests to verify the validation stream's quarantine output."""

from foldwise.plans.health.sql import DECODED_MESSAGES
from foldwise.schema import FEATURES

_MISSING_KEYS = ", ".join(
    f"if({key} IS NULL, '{key}', NULL)" for key in (*FEATURES, "id")
)

QUARANTINED_MESSAGES = f"""
WITH {DECODED_MESSAGES}
SELECT message_id, payload,
    CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN object IS NULL THEN 'malformed' ELSE 'bad_field' END AS reason,
    list_filter([{_MISSING_KEYS}], lambda key: key IS NOT NULL AND object IS NOT NULL) AS bad_fields
FROM decoded WHERE NOT is_valid
"""

"""Schema-independent DataFrame operators.  They take column names as
parameters and know nothing about songs or listeners."""

from tunelake.operators.dedupe import drop_repeats, keep_one
from tunelake.operators.filters import filter_null_key
from tunelake.operators.joins import broadcast_if_small, payload_bytes
from tunelake.operators.quality import gate_report, key_report

__all__ = [
    "drop_repeats", "keep_one", "filter_null_key",
    "broadcast_if_small", "payload_bytes", "gate_report", "key_report",
]

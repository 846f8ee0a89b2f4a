"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from claimlens.functions.columns import (
    backend_id,
    ipv4_to_long,
    join_access_modes,
    join_command,
    micros,
    volume_type,
)
from claimlens.functions.quantity import quantity_to_bytes

__all__ = [
    "backend_id",
    "ipv4_to_long",
    "join_access_modes",
    "join_command",
    "micros",
    "quantity_to_bytes",
    "volume_type",
]

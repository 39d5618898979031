"""Names for the tables one run makes."""

from __future__ import annotations

import uuid


def new_name(prefix: str) -> str:
    """A catalog table name no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"

"""Contract status policy shared by the marts.

``active`` and ``cancelled`` contracts are conversions; ``active`` ones also
carry premium; ``pending`` ones are counted on their own.  Any other status,
empty text or NULL counts nowhere.  The sets are parameters so a business that
counts differently can pass its own policy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadline.functions.text import _col


@dataclass(frozen=True)
class StatusPolicy:
    converted: tuple = ("active", "cancelled")
    active: tuple = ("active",)
    pending: tuple = ("pending",)
    accepted: tuple = ("active", "cancelled", "pending")

    def is_converted(self, status: Column | str) -> Column:
        return F.coalesce(_col(status).isin(*self.converted), F.lit(False))

    def is_active(self, status: Column | str) -> Column:
        return F.coalesce(_col(status).isin(*self.active), F.lit(False))

    def is_pending(self, status: Column | str) -> Column:
        return F.coalesce(_col(status).isin(*self.pending), F.lit(False))

    def is_accepted(self, status: Column | str) -> Column:
        return F.coalesce(_col(status).isin(*self.accepted), F.lit(False))


DEFAULT_POLICY = StatusPolicy()

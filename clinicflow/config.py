"""Run parameters shared by every stage.

Operators never read the clock: the batch label, the reference date for ages and
birth-date checks, and the audit timestamp all come from one ``RunConfig``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

DEFAULT_AS_OF = dt.date(2026, 6, 17)


def _default_run_time() -> dt.datetime:
    return dt.datetime(DEFAULT_AS_OF.year, DEFAULT_AS_OF.month, DEFAULT_AS_OF.day)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one load.

    ``run_time`` is a naive UTC timestamp stamped on audit columns; ``as_of`` is the
    day against which ages are banded and future birth dates are detected.
    """

    batch_id: str = "batch-2026-06-17"
    as_of: dt.date = DEFAULT_AS_OF
    run_time: dt.datetime = field(default_factory=_default_run_time)

    def with_batch(self, batch_id: str) -> "RunConfig":
        return RunConfig(batch_id=batch_id, as_of=self.as_of, run_time=self.run_time)

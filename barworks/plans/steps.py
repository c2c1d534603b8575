"""Jobs in steps: a failed step is tried again, finished ones are not repeated.

A journal beside the tables notes each finished step of a run.  Calling the run again, in the same process
or a later one, goes on behind the last finished step.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from barworks.sources.layers import Layers
from barworks.sources.tables import read_text, replace_text

log = logging.getLogger(__name__)


def run_steps(
    layers: Layers,
    run: str,
    steps: Sequence[tuple[str, Callable[[], None]]],
    attempts: int = 2,
    report: Callable[[], dict] = dict,
) -> list[dict]:
    """Run named steps in order; return ``step``, ``attempts`` and what ``report`` said once each had succeeded.

    ``run`` names the journal.  A step that fails ``attempts`` times ends the run with its
    last error.  Steps must change their tables in one step each, or in a way that a repeat mends.
    """
    path = f"{layers.root}/runs/{run}.json"
    finished = json.loads(read_text(layers.spark, path) or "[]")
    for name, step in steps[len(finished) :]:
        for attempt in range(1, attempts + 1):
            try:
                step()
                break
            except Exception:
                log.exception("step %s of run %s failed, attempt %s of %s", name, run, attempt, attempts)
                if attempt == attempts:
                    raise
        finished.append({"step": name, "attempts": attempt, **report()})
        replace_text(layers.spark, path, json.dumps(finished))
    return finished

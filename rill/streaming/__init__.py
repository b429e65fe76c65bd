"""Running streams: folders, triggers, sinks and keyed stores."""

from rill.streaming.jobs import Run, drain, run_continuous, shared_root

__all__ = ["Run", "drain", "run_continuous", "shared_root"]

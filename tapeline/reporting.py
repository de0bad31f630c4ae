"""Logging for job metrics."""

from __future__ import annotations

import logging

log = logging.getLogger("tapeline")


def log_metrics(job: str, **figures: object) -> None:
    """Log job metrics at INFO, attaching ``job`` and ``figures`` to the record for handlers."""
    message = ", ".join(f"{name}={value}" for name, value in figures.items())
    log.info("%s: %s", job, message, extra={"job": job, "figures": figures})

"""Fixtures that configure Spark and the LLM operators for small test corpora."""

import pytest

from tapeline.llm import parcels


@pytest.fixture(autouse=True)
def few_partitions_in_a_far_zone(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )


@pytest.fixture
def relayed(monkeypatch):
    """Route messages through relays even with only a few blocks, as happens on large corpora."""
    monkeypatch.setattr(parcels, "MAX_DIRECT_RECEIVERS", 3)
    monkeypatch.setattr(parcels, "LANES", 3)

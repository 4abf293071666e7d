"""Tests for partner names in forecast document metadata."""

from __future__ import annotations

import json
from pathlib import Path

from quayside.cli import main
from quayside.plans.merge import import_store
from tests.support import fact, facts


def test_forecast_uses_latest_partner_name_and_falls_back_to_code(spark, warehouse):
    name_history = [
        fact("2024-01", name="Brazil, old"),
        fact("2024-02", name="Brazil"),
        fact("2024-03", name=None),
    ]
    import_store(
        warehouse.store,
        facts(
            spark,
            *name_history,
            fact(code="PE", name=None),
            fact(code=None, name="Nowhere"),
        ),
    )
    site_dir = Path(warehouse.site_dir)

    for scope_args in ([], ["--all-partners"]):
        main(
            [
                "forecast",
                "--warehouse",
                str(site_dir.parent),
                "--name-partners",
                *scope_args,
            ]
        )

    partner_by_file = {
        file.name: json.loads(file.read_bytes())["metadata"]["partner"]
        for file in site_dir.rglob("forecast*.json")
    }
    assert partner_by_file == {
        "forecast.json": "Brazil",
        "forecast_BR.json": "Brazil",
        "forecast_PE.json": "PE",
    }

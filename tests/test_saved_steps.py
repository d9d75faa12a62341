"""Long provider jobs run each costly step once and read it again afterwards."""

import pytest

from caregrid.operators import confirm
from caregrid.plans import web_jobs


def test_assembly_resolves_sitemaps_once(spark, sf001, monkeypatch):
    calls, resolve = [], web_jobs.W.resolve_sitemaps
    monkeypatch.setattr(web_jobs.W, "resolve_sitemaps", lambda *a, **b: calls.append(a) or resolve(*a, **b))
    assert web_jobs.assemble_enrichment(spark, sf001).columns[0] == "npi"
    assert len(calls) == 1


def test_funnel_finds_sites_fetches_and_sitemaps_once(spark, sf001, monkeypatch):
    calls = []
    for module, name in ((web_jobs.W, "gate_confirmations"), (web_jobs, "_latest"), (web_jobs.W, "resolve_sitemaps")):
        step = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *a, name=name, step=step, **b: calls.append(name) or step(*a, **b))
    assert web_jobs.enrichment_funnel(spark, sf001).columns[0] == "state"
    assert sorted(calls) == ["_latest", "gate_confirmations", "resolve_sitemaps"]


def test_linking_does_not_type_saved_confirmations_again(spark, sf001, monkeypatch):
    class Reached(Exception):
        pass

    def link(prospects, pages, targets):
        raise Reached(targets._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(confirm, "confirm_sites", link)
    with pytest.raises(Reached) as reached:
        web_jobs.enrich_providers(spark, sf001)
    assert "payload" not in str(reached.value)

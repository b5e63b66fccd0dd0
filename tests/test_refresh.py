"""The end-to-end job writes every output and resumes a run folder."""

import tempfile

from gridlens.plans import jobs
from gridlens.plans.refresh import PANELS, refresh


def test_refresh_writes_everything_and_resumes(spark, data_root):
    small = f"{data_root}/sf0.001"
    run = tempfile.mkdtemp(prefix="gridlens-run-")
    first = {r.table: (r.path, r.rows) for r in refresh(spark, small, run_dir=run).collect()}
    for name in ("hourly", "parsed", "quarantine", "weather", "enriched", "enriched_csv",
                 "municipal_totals", "segment_stats", "anomaly_log", "audit_shortlist", *PANELS):
        assert name in first, name
    assert first["enriched"][1] == first["enriched_csv"][1]
    # A second run over the same folder reuses every complete table.
    again = {r.table: (r.path, r.rows) for r in refresh(spark, small, run_dir=run).collect()}
    assert again == first


def test_dashboard_panels(spark, data_root):
    out = {r.table: r.rows for r in jobs.executive_dashboard(spark, f"{data_root}/sf0.001").collect()}
    assert set(out) == set(PANELS)
    assert out["panel_intensity_by_rating"] == 7 and out["panel_savings_by_rating"] == 7

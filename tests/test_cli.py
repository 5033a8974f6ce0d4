"""The command line fails a run whose gate fails, unless asked only to report."""

from pricelake.__main__ import main


def test_quality_gate_exit_codes(spark, small_dir):
    assert main(["quality-gate", small_dir]) == 1
    assert main(["quality-gate", small_dir, "--report-only"]) == 0

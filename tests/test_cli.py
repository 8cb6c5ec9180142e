"""The command-line load exits with the gate's verdict."""

from paylens.__main__ import main
from paylens.plans import jobs


def test_cli_load_reports_gate_verdict(spark, data_dir, scratch):
    target = f"{scratch}/wh"
    status = main(["load", f"{data_dir}/sf0.001", target])
    verdict = jobs.last_verdict(spark, target).first()
    assert status == (0 if verdict.all_passed else 1)
    assert verdict.total_rules == 20

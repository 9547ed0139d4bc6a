"""Check physical plans for predicate pushdown, column pruning and unnecessary shuffles."""

import re

import pytest

from remitscope.operators.payments import timestamped_payments
from remitscope.plans.dashboard import charts, figures
from remitscope.plans.intake import messages
from remitscope.plans.rules import yardstick
from remitscope.plans.scoring import archive
from remitscope.sources import tables


@pytest.fixture
def plan_of(spark, sample_dir, capsys, session_conf):
    session_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(job) -> str:
        job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (messages.parse_messages, 0),
        (yardstick.rule_labels, 0),
        (yardstick.inject_anomalies, 0),
        (archive.score_whole_table, 0),
        (charts.chart_density_grid, 1),
        (figures.kpi_cube, 2),
    ],
)
def test_number_of_shuffles(plan_of, job, shuffles):
    plan = plan_of(job)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_pair_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of(figures.pair_view_tiles)
    assert "EqualTo(currency_pair,EUR/USD)" in plan
    assert (
        "ReadSchema: struct<amount:double,currency_pair:string,prediction_ml:int>"
        in plan
    )


def test_event_time_filter_parses_timestamp_once(plan_of):
    plan = plan_of(
        lambda spark, data_dir: timestamped_payments(tables.payments(spark, data_dir))
    )
    assert plan.count("RLIKE") == 1

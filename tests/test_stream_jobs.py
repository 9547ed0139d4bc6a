"""Streaming results are independent of batch boundaries, input order, restarts and replays."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from remitscope.session import session_defaults
from remitscope.sources import tables, versioned
from remitscope.sql import sql_for
from remitscope.streaming import retries, screening, sender_bursts, sender_contexts
from tests.support.compare import assert_same_rows, run_sql
from tests.support.handmade import at, make_messages_df


def test_session_defaults_respect_existing_conf_and_revert_on_exit(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    with session_defaults(spark, {set_key: "3", unset_key: "3"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)


@pytest.mark.parametrize(
    ("job_class", "read_input", "replayed"),
    [
        (screening.PaymentIngestion, tables.messages, screening.land_message_stream),
        (screening.RuleAlerts, tables.messages, screening.stream_rule_alerts),
        (
            retries.TransactionDeduplicator,
            tables.messages,
            retries.stream_first_deliveries,
        ),
        (
            sender_contexts.SenderContexts,
            tables.messages,
            sender_contexts.stream_sender_contexts,
        ),
        (
            sender_bursts.SenderBursts,
            tables.messages,
            sender_bursts.stream_sender_bursts,
        ),
    ],
)
def test_handles_out_of_order_input_and_crash_after_write(
    spark, awkward_dir, tmp_path, monkeypatch, job_class, read_input, replayed
):
    monkeypatch.setattr(versioned, "MERGED_FOLDERS", 2)
    df = read_input(spark, awkward_dir)
    input_dir = f"{tmp_path}/inbox"
    args = (
        [tables.currency_pairs(spark, awkward_dir)]
        if job_class is screening.RuleAlerts
        else []
    )

    class CrashingJob(job_class):
        def store(self, batch, trigger):
            super().store(batch, trigger)
            raise OSError("power cut")

    for bucket in range(3):
        df.filter(pmod(F.hash(df.columns[0]), lit(3)) == bucket).write.parquet(
            input_dir, "append"
        )
        stream_df = spark.readStream.schema(df.schema).parquet(input_dir)
        if bucket == 1:
            with pytest.raises(StreamingQueryException, match="power cut"):
                CrashingJob(spark, f"{tmp_path}/job", *args).catch_up(stream_df)
        else:
            job_class(spark, f"{tmp_path}/job", *args).catch_up(stream_df)

    stored_df = job_class(spark, f"{tmp_path}/job", *args).result()
    assert_same_rows(stored_df, run_sql(sql_for(replayed), awkward_dir))


def rows_scanned(df) -> int:
    """Execute ``df`` and count the rows its Parquet scans output after file and page pruning."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (scan for scan in scans if "parquet" in scan.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def run_triggers(job, *batches) -> None:
    for trigger_id, payments in enumerate(batches):
        job.store(job.transform(make_messages_df(job.spark, payments)), trigger_id)


def test_late_message_merges_sessions_without_scanning_other_days(
    spark, tmp_path, session_conf
):
    def make_payments(*receiver_minute_pairs):
        return [
            {
                "sender_id": "S",
                "receiver_id": receiver,
                "tx_timestamp": at(minutes=minutes),
            }
            for receiver, minutes in receiver_minute_pairs
        ]

    job = sender_bursts.SenderBursts(spark, str(tmp_path))
    around_midnight = make_payments(
        ("A", -5), ("B", -4), ("B", 4), ("C", 5), ("D", 6), ("E", 11)
    )
    later_days = (
        make_payments(*(("A", (24 * day + n) * 60) for n in range(9)))
        for day in (3, 5, 7)
    )
    run_triggers(
        job,
        around_midnight,
        *later_days,
        make_payments((None, 0)),
        make_payments(("A", 1)),
    )
    (burst,) = job.result().collect()
    assert (burst.messages, burst.receivers) == (7, 4)
    assert (burst.last_time - burst.first_time).seconds == 11 * 60

    session_conf("spark.sql.adaptive.enabled", False)
    slot_df = job.transform(
        make_messages_df(spark, make_payments(("A", 5 * 1440)))
    ).selectExpr("*", "micros slot")
    assert rows_scanned(job.sessions_near(slot_df, trigger=6)) == 9


def test_trigger_prunes_parquet_pages_by_sender(
    spark, tmp_path, session_conf, monkeypatch
):
    monkeypatch.setattr(versioned, "PAGE_ROWS", 100)
    job = sender_contexts.SenderContexts(spark, str(tmp_path))
    run_triggers(
        job,
        *([{"sender_id": f"{batch}-{n}"} for n in range(10_000)] for batch in range(3)),
    )
    session_conf("spark.sql.adaptive.enabled", False)
    buffers_df = job.buffers_of(spark.sql("SELECT '1-77' AS sender_id"), trigger=3)
    assert rows_scanned(buffers_df) < 3000 and buffers_df.count() == 1

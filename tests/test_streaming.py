"""Tests for streaming jobs with late and duplicate events, and a crash between a batch write and its checkpoint commit."""

import math
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimloom.schemas import QUALITY_UPDATES_SCHEMA, SERVICE_FEED_SCHEMA
from claimloom.streaming import counts, health, ingest, runner, scores, visits
from tests.compare import to_multiset, get_physical_plan
from tests.made_up import SOURCE_SCHEMAS, make_arrow_table, at, table

DAY, WEEK = 1440, 7 * 1440
JAN_1 = date(2018, 1, 1)
JAN_2 = date(2018, 1, 2)
JAN_8 = date(2018, 1, 8)


def make_event(event_id: int, minute: float, delay: float = 0, **overrides) -> dict:
    defaults = {
        "beneficiary_id": 7,
        "npi": "1",
        "state": "XA",
        "zip_code": "004170001",
        "hcpcs_code": "A",
    }
    timestamps = {"service_at": at(minute), "submitted_at": at(minute + delay)}
    return {
        "event_id": event_id,
        "billed_units": 1.0,
        **defaults,
        **timestamps,
        **overrides,
    }


FIRST_BATCH = [
    make_event(1, 10),
    make_event(2, 70, hcpcs_drug_indicator="Y"),
    *[make_event(3, DAY, npi="unlisted", hcpcs_code=None, billed_units=math.nan)] * 3,
    make_event(4, 0, service_at=None, npi=None),
]
# A duplicate, an event between two visits delayed by exactly a week (not yet late), and a late event before both visits.
SECOND_BATCH = [
    make_event(1, 10),
    make_event(5, 40, delay=WEEK, zip_code="00417"),
    make_event(6, 5, delay=WEEK + 1),
]


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Return a function that runs ``job(stream, path)`` after each input batch and returns the output path.

    On the last batch, the job crashes once after writing and is then restarted.
    """

    def start_with_crash(stream_df, write_batch, path, interval):
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(stream_df))

        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("crashed")

        return runner.start(stream_df, write_and_crash, path, interval)

    def run_job(
        module,
        job,
        deliveries=(FIRST_BATCH, SECOND_BATCH),
        source="service_feed",
        schema=SERVICE_FEED_SCHEMA,
    ) -> str:
        input_dir = tmp_path / "inbox"
        output_path = str(tmp_path / "output")
        input_dir.mkdir()
        for batch_number, records in enumerate(deliveries, 1):
            pq.write_table(
                make_arrow_table(SOURCE_SCHEMAS[source], records),
                input_dir / f"{batch_number}.parquet",
            )
            if batch_number == len(deliveries):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crashed"
                ):
                    patch.setattr(module, "start", start_with_crash)
                    job(
                        runner.read_parquet_stream(spark, str(input_dir), schema),
                        output_path,
                    ).awaitTermination()
            job(
                runner.read_parquet_stream(spark, str(input_dir), schema), output_path
            ).awaitTermination()
        return output_path

    return run_job


def test_events_are_ingested_exactly_once(spark, replay):
    path = replay(ingest, ingest.ingest_events)
    assert to_multiset(
        ingest.read_ingested_events(spark, path).select(
            "event_id", "destination", "service_date", "is_late"
        )
    ) == to_multiset(
        [
            *[(event_id, "events", JAN_1, False) for event_id in (1, 2, 5)],
            (6, "events", JAN_1, True),
            (3, "quarantine", JAN_2, False),
            (4, "quarantine", None, False),
        ]
    )
    assert (
        spark.read.parquet(f"{path}/destination=events/service_date=2018-01-01").count()
        == 4
    )


def test_procedures_are_counted_once_with_specialty_and_score(spark, replay):
    directory_df = table(
        spark, "npi, primary_specialty", [("1", "EYES"), ("1", "FEET"), (None, "HANDS")]
    )
    quality_df = table(
        spark, "npi, final_mips_score double", [("1", 80.0), (None, 10.0)]
    )
    path = replay(
        counts,
        lambda feed_df, path: counts.count_procedures(
            feed_df, directory_df, quality_df, path
        ),
    )
    assert to_multiset(counts.live_summary_table(spark, path).read()) == to_multiset(
        [
            ("1", None, "XA", "00417", "A", "FEET", 80.0, 4),
            ("unlisted", None, "XA", "00417", "none", None, None, 1),
            (None, None, "XA", "00417", "A", None, None, 1),
        ]
    )


def test_late_events_update_daily_volume(spark, replay):
    volume_table = counts.daily_volume_table(
        spark, replay(counts, counts.count_daily_volume)
    )
    assert to_multiset(volume_table.read(through=1)) == to_multiset(
        [("XA", JAN_1, 1, 1, 0), ("XA", JAN_2, 1, 0, 0)]
    )
    assert to_multiset(volume_table.read()) == to_multiset(
        [("XA", JAN_1, 3, 1, 1), ("XA", JAN_2, 1, 0, 0)]
    )


def test_deduplication_state_uses_rocksdb_without_changing_session_config(
    spark, replay
):
    offsets_file = Path(
        replay(counts, counts.count_daily_volume, deliveries=[FIRST_BATCH]),
        "_progress",
        "offsets",
        "0",
    )
    assert "RocksDBStateStoreProvider" in offsets_file.read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_feed_health_counts_duplicates_across_batches(spark, replay):
    directory_df = table(spark, "npi", [("1",), ("1",), (None,)])
    path = replay(
        health, lambda feed_df, path: health.monitor_feed(feed_df, directory_df, path)
    )
    assert to_multiset(health.health_table(spark, path).read()) == to_multiset(
        [
            (JAN_1, 4, 3, 2, 1, 0, 0, 0),
            (JAN_2, 3, 1, 3, 0, 3, 3, 3),
            (JAN_8, 2, 2, 0, 0, 0, 0, 0),
        ]
    )


def test_late_events_extend_and_merge_visits(spark, replay):
    visit_table = visits.visit_table(
        spark,
        replay(
            visits,
            visits.track_visits,
            deliveries=(FIRST_BATCH, FIRST_BATCH, SECOND_BATCH),
        ),
    )
    unchanged_visit = (7, "unlisted", at(DAY), at(DAY), 1, 0)
    assert to_multiset(visit_table.read(through=2)) == to_multiset(
        [
            (7, "1", at(10), at(10), 1, 0),
            (7, "1", at(70), at(70), 1, 1),
            unchanged_visit,
        ]
    )
    assert to_multiset(visit_table.read()) == to_multiset(
        [(7, "1", at(5), at(70), 4, 1), unchanged_visit]
    )


@pytest.mark.parametrize("job", [visits.track_visits, health.monitor_feed])
def test_batch_does_not_read_or_rewrite_other_date_partitions(spark, tmp_path, job):
    def process_batch(file_name: str, events: list[dict]) -> dict[Path, bytes]:
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS["service_feed"], events * 2),
            tmp_path / "inbox" / file_name,
        )
        feed_df = runner.read_parquet_stream(
            spark, f"{tmp_path}/inbox", SERVICE_FEED_SCHEMA
        )
        extra_args = [table(spark, "npi", [])] if job is health.monitor_feed else []
        job(feed_df, *extra_args, f"{tmp_path}/output").awaitTermination()
        return {
            file: file.read_bytes()
            for file in tmp_path.glob("output/**/*=2018-01-01/*.parquet")
        }

    (tmp_path / "inbox").mkdir()
    first_day_files = process_batch(
        "1.parquet", [make_event(1, 600), make_event(2, DAY + 600)]
    )
    # Corrupt the files on purpose so that any attempt to read them fails.
    for file in first_day_files:
        file.write_bytes(b"unreadable")
    assert first_day_files and process_batch(
        "2.parquet", [make_event(3, DAY + 610)]
    ) == dict.fromkeys(first_day_files, b"unreadable")


def test_multi_day_visit_is_updated_by_events_on_any_of_its_days(spark, replay):
    long_visit_events = [make_event(n, DAY - 10 + 30 * n) for n in range(100)]
    deliveries = (
        long_visit_events,
        [make_event(200, 2 * DAY + 700)],
        [make_event(201, DAY - 40), make_event(202, 4 * DAY)],
    )
    visit_table = visits.visit_table(
        spark, replay(visits, visits.track_visits, deliveries)
    )
    assert to_multiset(
        visit_table.read().select("first_service_at", "n_events")
    ) == to_multiset([(at(DAY - 40), 102), (at(4 * DAY), 1)])


def test_keeps_latest_score_regardless_of_value_or_arrival_order(spark, replay):
    quality_df = table(
        spark, "npi, final_mips_score double", [("1", 90.0), ("2", 70.0), (None, 1.0)]
    )
    first_batch = [
        (1, at(20), "1", "50"),
        (2, at(20), "1", "40"),
        (3, at(30), "2", "N/A"),
    ]
    second_batch = [
        (4, at(10), "1", "60"),
        (5, at(0), "3", " 30 "),
        (6, at(0), None, "20"),
        first_batch[0],
    ]

    def start_job(updates_df, path):
        return scores.track_scores(updates_df, quality_df, path)

    path = replay(
        scores,
        start_job,
        (first_batch, second_batch),
        "quality_updates",
        QUALITY_UPDATES_SCHEMA,
    )
    expected = [("1", 40.0, at(20), 2), ("2", 70.0, None, None), ("3", 30.0, at(0), 5)]
    assert to_multiset(scores.score_table(spark, path).read()) == to_multiset(expected)

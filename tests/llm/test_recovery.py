"""Tests that pipeline results are unchanged by repeated loss of shuffle output."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import corpus_pipeline
from matinee.llm.tables import read_table
from matinee.sources.scratch import materialize_to_parquet
from tests.support import collect_sorted_rows


@contextmanager
def losing_workers(spark):
    """Simulate worker loss by reporting the only worker as removed each time a job starts."""
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_worker_failures():
        job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.002):
            if job_count < (job_count := scheduler.numTotalJobs()):
                scheduler.workerRemoved("worker", host, "lost for the test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


def any_stage_was_retried(spark) -> bool:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup()))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return any(stage.currentAttemptId > 0 for stage in stages)


def test_every_stage_recovers_from_lost_shuffle_output(spark, sample):
    docs = read_table(spark, sample, "documents")
    for name, stage_fn in corpus_pipeline.STAGES:
        with losing_workers(spark):
            recovered_df = materialize_to_parquet(stage_fn(spark, docs, sample), name)
        docs = materialize_to_parquet(stage_fn(spark, docs, sample), name)
        assert collect_sorted_rows(recovered_df) == collect_sorted_rows(docs), name
    assert any_stage_was_retried(spark)

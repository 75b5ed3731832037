"""Keep a job running: let it catch up again and again until it is stopped.

The streaming jobs process what has arrived, return their result and keep their
state in their run folder.  Called again with the same folder they go on from
there, so running one all day takes no more than calling it at an interval.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


class RunningJob:
    """A job that runs every ``every`` seconds in the background.

    ``result`` is what the last finished run returned.  An error ends the job and
    is raised by ``stop`` and ``wait_for_run``.
    """

    def __init__(self, run: Callable[[], DataFrame], every: float, spark: SparkSession):
        self.result: DataFrame | None = None
        self.runs = 0
        self._run, self._every = run, every
        self._error: BaseException | None = None
        self._stopping, self._news = threading.Event(), threading.Condition()
        self._thread = threading.Thread(target=inheritable_thread_target(spark)(self._loop), daemon=True)
        self._thread.start()

    def _loop(self) -> None:
        while not self._stopping.is_set():
            began = time.monotonic()
            try:
                result = self._run()
            except Exception as error:  # handed to whoever waits for the job
                self._error = error
                self._stopping.set()
            with self._news:
                if self._error is None:
                    self.result, self.runs = result, self.runs + 1
                self._news.notify_all()
            self._stopping.wait(max(0.0, self._every - (time.monotonic() - began)))

    def wait_for_run(self) -> DataFrame:
        """Wait for a run that begins after this call, and return its result."""
        with self._news:
            target = self.runs + 2  # the run under way may have missed the newest input
            self._news.wait_for(lambda: self.runs >= target or self._stopping.is_set())
        return self._checked()

    def stop(self) -> DataFrame | None:
        """Let the run under way finish, and return the last result."""
        self._stopping.set()
        self._thread.join()
        return self._checked()

    def _checked(self) -> DataFrame | None:
        if self._error is not None:
            raise self._error
        return self.result


def keep_running(job: Callable[..., DataFrame], spark: SparkSession, source, run_dir: str, every: float = 10.0, **options) -> RunningJob:
    """Run ``job(spark, source, run_dir=run_dir, **options)`` every ``every`` seconds until stopped."""
    return RunningJob(lambda: job(spark, source, run_dir=run_dir, **options), every, spark)

"""Fault injection helpers for testing job recovery."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from bestiary.paths import SharedPath


@contextmanager
def crash_before_commit(table: str, spared: int = 0) -> Iterator[None]:
    """Inject a crash between writing and committing rows to ``table``, and assert that the block raises.

    The first ``spared`` commits to that table succeed.
    """
    original_create_text = SharedPath.create_text
    commit_attempts = []

    def create_or_crash(path: SharedPath, text: str) -> None:
        if f"/{table}/versions/" in path.uri:
            commit_attempts.append(path)
            if len(commit_attempts) > spared:
                raise OSError("simulated crash")
        original_create_text(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(SharedPath, "create_text", create_or_crash)
        yield


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each odd-numbered partition at the end of its first task attempt.

    Retries emit the rows of each Arrow batch in reverse order.
    """

    def simulate_flaky_task(batches: Iterator) -> Iterator:
        task_context = TaskContext.get()
        for batch in batches:
            yield (
                batch.take(list(reversed(range(len(batch)))))
                if task_context.attemptNumber()
                else batch
            )
        if task_context.partitionId() % 2 and not task_context.attemptNumber():
            raise OSError("simulated loss of a task")

    return df.mapInArrow(simulate_flaky_task, df.schema)

"""Shuffle sorted hashes, in packed batches, to the tasks that own their hash ranges.

With very many tasks, one batch per destination would be nearly empty, and the batch count would
grow quadratically with corpus size. Each sender therefore emits at most :data:`FAN_OUT` batches.
Above that task count, a batch goes to an intermediate task within a wider range, which merges its
input and forwards it in the next stage.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext

from tallyhouse.llm.arrays import hash_bucket, iter_runs

FAN_OUT = 256


class ShuffleStage(NamedTuple):
    """A shuffle across ``tasks`` tasks that routes each hash to within ``span`` of its final task."""

    tasks: int
    span: int

    def parcels(self, hashes: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Yield (destination task, slice) pairs for ``hashes``, which must be sorted ascending."""
        salt = int(hashes.sum()) + TaskContext.get().partitionId()
        for first_task, run in iter_runs(
            hash_bucket(hashes, self.tasks) // self.span * self.span
        ):
            yield first_task + salt % min(self.span, self.tasks - first_task), run


def plan_shuffle_stages(num_tasks: int) -> list[ShuffleStage]:
    """Plan the fewest shuffle stages needed to route every hash to its final task."""
    num_stages = max(1, math.ceil(math.log(num_tasks, FAN_OUT)))
    fan_out = math.ceil(num_tasks ** (1 / num_stages))
    return [
        ShuffleStage(num_tasks, fan_out**remaining)
        for remaining in reversed(range(num_stages))
    ]

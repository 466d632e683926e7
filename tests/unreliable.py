"""Input whose tasks fail once."""

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame


def inject_task_retries(rows: DataFrame) -> DataFrame:
    """The same rows, from tasks that die halfway and are run again with their rows in another order."""

    def shuffle_and_fail_once(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up failure")

    return rows.mapInArrow(shuffle_and_fail_once, rows.schema)

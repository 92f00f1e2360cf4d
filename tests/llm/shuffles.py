"""Shuffle metrics from executed query plans."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total row count of its final shuffle stages."""
    df.collect()
    leaves = (
        df._jdf.queryExecution().executedPlan().executedPlan().plan().collectLeaves()
    )
    stages = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        stage.getRuntimeStatistics().rowCount().get()
        for stage in stages
        if stage.nodeName() == "ShuffleQueryStage"
    )

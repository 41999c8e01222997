import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tablework.plans.parallel import run_concurrently


def count_max_tree_stage_tasks(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run `action` and return the maximum task count across its tree-training stages."""

    def run_in_job_group(group_id: str) -> list[int]:
        spark.sparkContext.setJobGroup(group_id, "tree fits")
        action()
        return tracker.getJobIdsForGroup(group_id)

    tracker = spark.sparkContext.statusTracker()
    # Job groups are thread-local, so a separate thread keeps this one from leaking to the caller.
    [job_ids] = run_concurrently(spark, run_in_job_group, [uuid.uuid4().hex])
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(
        stage.numTasks for stage in stages if stage and "RandomForest" in stage.name
    )

"""Long series of jobs do not fill the disk with shuffles."""

import time

from edgewise.sources.stage import stage


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_")}


def test_a_saved_result_leaves_no_shuffle_files(spark, scratch):
    before = shuffle_files(spark)
    saved = stage(spark.range(1000).repartition(4, "id"), f"{scratch}/saved")
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert saved.count() == 1000

"""Storage of intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartclock.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="cartclock-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for results with no explicit output location."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an application-scoped temporary folder that is deleted when the application exits."""
    return files.make_temp_folder(spark, get_shared_root(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint. Best for narrow or aggregated DataFrames."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table. Best for wide DataFrames whose reads can be pruned."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").partitionBy(list(partition_by)).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_small_table(rows: DataFrame) -> DataFrame:
    """Stage a table much smaller than the job's input, writing one file per core instead of per shuffle partition."""
    return stage(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism))

"""Session construction for command-line use, benchmarks and tests."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "peerlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the settings the jobs are tuned for.

    Adaptive query execution coalesces small shuffle partitions and splits
    skewed join partitions at run time; Arrow carries the batches that the
    autoencoder and the similarity kernels exchange with Python workers.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Python workers run the small NumPy kernels; one BLAS thread each avoids oversubscribing cores.
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        "spark.executorEnv.OMP_NUM_THREADS": "1",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The NumPy kernels run in Python workers, which import their functions by
    module name. Clusters normally install the package on every node; when
    it is not installed there, this zips the package once per SparkContext
    and registers the archive with ``addPyFile``, which Spark copies to
    every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_peerlens_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="peerlens-pkg-"), "peerlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    sc._peerlens_shipped = True

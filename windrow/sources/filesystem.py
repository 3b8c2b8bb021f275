"""Access any Spark-supported storage through the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, location: str):
    """Return a location's Hadoop ``FileSystem`` and ``Path``, which PySpark does not wrap."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path

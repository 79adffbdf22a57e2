"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class StorageDirectory:
    """A local, HDFS or object-store directory. Name arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._locate("").getFileSystem(hadoop_conf)

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self) -> list[str]:
        if not self.has(""):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(""))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        stream = self._files.create(self._locate(f"{name}.pending"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{name}.pending", name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not create {self.path}/{new_name}")

    def remove_own(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on one the caller created during this run."""
        self._files.delete(self._locate(name), True)

    def absolute(self, name: str) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._locate(name)).toString()

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``location`` of each input file, reusing Spark's file listing without copying it out of the JVM."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("location")

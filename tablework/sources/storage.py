"""Basic file operations on any storage accessible to Spark, using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _at(self, relative_path: str):
        return self._path_class(f"{self.path}/{relative_path}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._at(""))

    def exists(self, relative_path: str = "") -> bool:
        return self._system.exists(self._at(relative_path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._system.globStatus(self._at(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def read_text(self, relative_path: str) -> str:
        stream = self._system.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        stream = self._system.create(self._at(relative_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_modified(self, relative_path: str, epoch_millis: int) -> None:
        self._system.setTimes(self._at(relative_path), epoch_millis, -1)

    def publish(self, staging_dir: str, target_dir: str) -> bool:
        """Atomically rename `staging_dir` to `target_dir`. If the target exists, keep `staging_dir` and return False."""
        if self.exists(target_dir):
            return False
        if not self._system.rename(self._at(staging_dir), self._at(target_dir)):
            raise OSError(
                f"could not rename {staging_dir} to {target_dir} in {self.path}"
            )
        # If a concurrent writer created the target first, Hadoop moves the staging directory inside it.
        nested_dir = f"{target_dir}/{staging_dir.rpartition('/')[2]}"
        if self.exists(nested_dir):
            self._system.rename(self._at(nested_dir), self._at(staging_dir))
            return False
        return True

    def remove_file(self, relative_path: str) -> bool:
        """Delete a single file (non-recursively) and return whether it existed."""
        return self._system.delete(self._at(relative_path), False)

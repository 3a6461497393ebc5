"""A set of outputs at fixed places that is replaced as a whole.

Readers find the outputs below `<root>/current/`. A run builds the next set beside it, below
`<root>/next/`, and exchanges the two folders when every output is complete, so readers never
see a mixture, and a failed run changes nothing. What was current before then waits in `next`,
as the only earlier version that is kept, until the following run writes over it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class OutputSet:
    """The folders `current` and `next` below `root`. One run at a time may use them."""

    def __init__(self, spark: SparkSession, root: str):
        self.current, self.next = (f"{root.rstrip('/')}/{name}" for name in ("current", "next"))
        self._moving = f"{root.rstrip('/')}/moving"
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._repair()

    def _has(self, folder: str) -> bool:
        return self._files.exists(self._path(folder))

    def _rename(self, old: str, new: str) -> None:
        if self._has(new) or not self._files.rename(self._path(old), self._path(new)):
            raise OSError(f"cannot rename {old} to {new}")

    def _repair(self) -> None:
        """Finish or undo an exchange that was interrupted between two of its steps."""
        if self._has(self._moving):
            self._rename(self._moving, self.next if self._has(self.current) else self.current)

    def exchange(self) -> None:
        """Make the next set the current one."""
        if self._has(self.current):
            self._rename(self.current, self._moving)
        self._rename(self.next, self.current)
        self._repair()

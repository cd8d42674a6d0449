"""One job at a time per pipeline root, also after a job was killed."""

from __future__ import annotations

import threading
import time

from pyspark.sql import SparkSession

from pingflow.sources.tables import _fs, list_dir_names, make_dirs, remove_own

#: A holder renews its lock this often; one that missed several renewals is taken for dead.
RENEW_SECONDS = 60
STALE_SECONDS = 15 * 60


class PassInProgress(RuntimeError):
    """Another job holds the root's lock."""


class RootLock:
    """Numbered files in one folder: the highest number holds the lock while it is renewed.

    A killed job leaves its file behind.  Once that is stale, the next job creates the next
    number; two jobs that try at once create the same file, and only one of them can.
    """

    def __init__(self, spark: SparkSession, folder: str, stale_seconds: float = STALE_SECONDS):
        self.spark, self.folder, self.stale_seconds = spark, folder, stale_seconds
        self.released = threading.Event()

    def _age(self, path: str) -> float:
        fs, p = _fs(self.spark, path)
        return time.time() - fs.getFileStatus(p).getModificationTime() / 1000

    def _renew(self, fs, p) -> None:
        while not self.released.wait(RENEW_SECONDS):
            fs.create(p, True).close()

    def __enter__(self) -> RootLock:
        make_dirs(self.spark, self.folder)
        last = max((int(n) for n in list_dir_names(self.spark, self.folder) if n.isdigit()), default=0)
        if last and self._age(f"{self.folder}/{last:010d}") < self.stale_seconds:
            raise PassInProgress(f"another job holds {self.folder}/{last:010d}")
        self.path = f"{self.folder}/{last + 1:010d}"
        fs, p = _fs(self.spark, self.path)
        if not fs.createNewFile(p):
            raise PassInProgress(f"another job has just taken {self.path}")
        self.renewal = threading.Thread(target=self._renew, args=(fs, p), daemon=True)
        self.renewal.start()
        return self

    def __exit__(self, *exc) -> bool:
        self.released.set()
        self.renewal.join()
        remove_own(self.spark, self.path)
        return False

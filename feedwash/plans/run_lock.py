"""At most one active run: a lock file on the shared filesystem that names its owner."""

from __future__ import annotations

import contextlib
import threading
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class LostLock(RuntimeError):
    """The run no longer holds its lock and must not write."""


class RunLock:
    """A lock file that holds the token of the run that made it.

    Only one run can create the file; a second start fails at once without touching the target.
    The owner shows that it is alive by rewriting a file of its own beside the lock, named by
    its token. Once neither has changed for ``expires_seconds``, as after a killed run, another run may take
    the lock over.

    A run that was only stalled finds another token in the file, or none. Sinks that know the lock
    call ``check`` just before they replace their target, so such a run fails instead of writing. A run
    removes no lock but its own; one that it takes over is renamed and stays beside the new one.
    """

    def __init__(self, spark: SparkSession, lock_uri: str, expires_seconds: float = 600.0):
        jvm = spark.sparkContext._jvm
        self._make_path = jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(lock_uri)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._expires = expires_seconds
        self._token = ""

    def _beside(self, end: str):
        return self._make_path(f"{self._path.toString()}.{end}")

    def _write(self, path, overwrite: bool) -> None:
        out = self._fs.create(path, overwrite)
        try:
            out.write(bytearray(self._token, "utf-8"))
        finally:
            out.close()

    def _owner(self, path) -> str | None:
        """The token in a lock file; None if there is no file."""
        try:
            source = self._fs.open(path)
        except Py4JJavaError:
            return None
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()

    def _last_sign(self, owner: str) -> float:
        """When the owner last showed that it is alive."""
        signs = [0.0]
        for path in (self._path, self._beside(owner)) if owner else (self._path,):
            with contextlib.suppress(Py4JJavaError):
                signs.append(self._fs.getFileStatus(path).getModificationTime() / 1000)
        return max(signs)

    def _move_away(self, token: str):
        """Rename the lock if it is that of ``token``; returns its new path.

        Reading and renaming are two steps, so a newer owner's lock may be caught; it is given back.
        """
        aside = self._beside(f"ended-{uuid.uuid4().hex}")
        try:
            if self._owner(self._path) != token or not self._fs.rename(self._path, aside):
                return None
        except Py4JJavaError:
            return None
        if self._owner(aside) != token:
            self._fs.rename(aside, self._path)
            return None
        return aside

    def _create(self) -> bool:
        try:
            self._write(self._path, overwrite=False)
            return self._owner(self._path) == self._token
        except Py4JJavaError as error:
            if "AlreadyExists" in str(error.java_exception):
                return False
            raise

    def _take_over(self) -> bool:
        owner = self._owner(self._path)
        if owner is None:
            return True
        return time.time() - self._last_sign(owner) >= self._expires and self._move_away(owner) is not None

    def _show_life(self, token: str, ended: threading.Event) -> None:
        while not ended.wait(self._expires / 4):
            with contextlib.suppress(Py4JJavaError):  # the next sign comes well before the lock expires
                self._write(self._beside(token), overwrite=True)

    def check(self) -> None:
        """Raise ``LostLock`` unless this run still holds the lock."""
        if not self._token or self._owner(self._path) != self._token:
            raise LostLock(f"{self._path.toString()} now belongs to another run")

    def __enter__(self) -> RunLock:
        self._token = uuid.uuid4().hex
        if not self._create() and not (self._take_over() and self._create()):
            self._token = ""
            raise RuntimeError(f"another run holds {self._path.toString()}")
        self._ended = threading.Event()
        self._signs = threading.Thread(target=self._show_life, args=(self._token, self._ended), daemon=True)
        self._signs.start()
        return self

    def __exit__(self, *exc) -> None:
        token, self._token = self._token, ""
        self._ended.set()
        self._signs.join()
        own = self._move_away(token)
        if own is not None:
            self._fs.delete(own, False)
        self._fs.delete(self._beside(token), False)

"""Lease-based locking that limits a table to one writer at a time."""

from __future__ import annotations

import logging
import math
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripyard.storage import Storage

log = logging.getLogger(__name__)

LEASE_SECONDS = 60.0
_RENEWALS_PER_LEASE = 6


class LeaseLostError(RuntimeError):
    """Raised when a lease was not renewed in time, so another run may be writing."""


class Lease:
    """A time-limited lock held by one run and backed by a lock file."""

    def __init__(self, storage: Storage, lock_path: str, seconds: float) -> None:
        self._storage = storage
        self._marker = lock_path
        self._seconds = seconds
        self._held_until = math.inf
        self._failure: Exception | None = None
        self._renew()

    def check(self) -> None:
        """Raise :class:`LeaseLostError` unless the lease has been held continuously."""
        if self._failure or time.monotonic() > self._held_until:
            raise LeaseLostError(
                f"{self._marker} was not renewed in time"
            ) from self._failure

    @contextmanager
    def renewed(self) -> Iterator[None]:
        """Renew the lease in the background while the block runs. Raise on exit if it was lost."""
        stop_event = threading.Event()

        def run_heartbeat() -> None:
            try:
                while not stop_event.wait(self._seconds / _RENEWALS_PER_LEASE):
                    self._renew()
            except Exception as exc:
                self._failure = exc

        heartbeat_thread = threading.Thread(
            target=run_heartbeat, name="lease-renewal", daemon=True
        )
        heartbeat_thread.start()
        try:
            yield
            self.check()
        finally:
            stop_event.set()
            heartbeat_thread.join()

    def _renew(self) -> None:
        start_time = time.monotonic()
        self._storage.touch(self._marker)
        self.check()
        self._held_until = start_time + self._seconds


@contextmanager
def sole_writer(
    spark: SparkSession, folder: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[Lease]:
    """Acquire the lease in ``folder``, blocking while another run in any process holds it.

    Each run creates a lock file and proceeds only if it then finds no other unexpired lock. The
    lock is renewed while the run is active, so a killed run's lock expires and needs no cleanup.
    """
    storage = Storage(spark)
    while True:
        with storage.temporary_path(folder, "run") as lock_path:
            lease = Lease(storage, lock_path, lease_seconds)
            mtimes = {
                entry.name: entry.modified for entry in storage.entries(folder, "run-*")
            }
            now = mtimes.pop(lock_path.rsplit("/", 1)[1])
            if all(now - mtime > lease_seconds * 1000 for mtime in mtimes.values()):
                with lease.renewed():
                    yield lease
                return
        log.info("waiting for the run that holds the lease in %s", folder)
        # Add jitter so that competing runs do not retry in lockstep.
        time.sleep(random.uniform(0, lease_seconds / 20))

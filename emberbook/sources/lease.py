"""File-based leases that prevent concurrent runs of a job on the same folder."""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from emberbook.sources.files import Location

EXPIRY_SECONDS = 120.0
_TIE_BREAK_SECONDS = 1.0


@contextmanager
def exclusive_run(
    leases: Location, expiry_seconds: float = EXPIRY_SECONDS
) -> Iterator[bool]:
    """Try to acquire an exclusive lease and yield whether it was acquired.

    Each run writes its own lease file, renews it from a heartbeat thread and deletes it on
    exit. A lease left by a killed run expires after ``expiry_seconds``.
    """
    lease_file = leases / f"{time.time_ns()}-{uuid.uuid4().hex}"
    stop_event = threading.Event()

    def list_competing_leases() -> list[str]:
        mtimes = leases.modification_times()
        now = mtimes.pop(lease_file.name)
        return [name for name, mtime in mtimes.items() if now - mtime < expiry_seconds]

    def renew_lease() -> None:
        while not stop_event.wait(expiry_seconds / 4):
            lease_file.write_text("active")

    lease_file.write_text("active")
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        competing_leases = list_competing_leases()
        if competing_leases and lease_file.name < min(competing_leases):
            # Simultaneous runs see each other's leases; the earliest waits for the others to exit.
            time.sleep(_TIE_BREAK_SECONDS)
            competing_leases = list_competing_leases()
        yield not competing_leases
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_file.remove()

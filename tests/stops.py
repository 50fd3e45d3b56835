"""Fault injection helpers that crash a job at a specified write."""

from roadledger import Store, schemas


class SimulatedCrash(Exception):
    """Raised to simulate process termination."""


def crash_on_write(store: Store, table: schemas.Table, method_name: str) -> Store:
    """Return a store over the same paths that raises SimulatedCrash when `method_name` is called on `table`."""
    crashing_store = Store(store.spark, store.root, store.inputs)

    def write_or_crash(target, *args):
        if target == table:
            raise SimulatedCrash
        return getattr(store, method_name)(target, *args)

    setattr(crashing_store, method_name, write_or_crash)
    return crashing_store

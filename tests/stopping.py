"""Fault injection helpers that simulate a node failure partway through a job."""

import math

from airloom.sources.tables import Table
from airloom.sources.warehouse import Warehouse


class Stopped(Exception):
    """Raised to simulate a job failure."""


class FailingWarehouse(Warehouse):
    """Warehouse that allows `changes_left` commits, then fails the next after its files are written."""

    changes_left = math.inf

    def table(self, *args) -> Table:
        table = super().table(*args)
        original_commit = table._commit

        def commit_or_fail(version):
            if not self.changes_left:
                raise Stopped(table.path)
            self.changes_left -= 1
            original_commit(version)

        table._commit = commit_or_fail
        return table

"""A Spark call-centre warehouse that turns raw call files into scored calls, marts and reports."""

from callhouse.plans.load import run_incremental, run_load
from callhouse.rules import STANDARD_RULES, Rules
from callhouse.sources.call_files import read_call_files
from callhouse.storage.warehouse import Warehouse

__all__ = [
    "STANDARD_RULES",
    "Rules",
    "Warehouse",
    "read_call_files",
    "run_incremental",
    "run_load",
]

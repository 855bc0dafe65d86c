"""Company ownership and control analytics on Apache Spark."""

from stakeline.operators.paging import Cursor, read_page
from stakeline.operators.selection import Search, Selection
from stakeline.plans.follow_ups import open_search_index
from stakeline.plans.publication import refresh_publication
from stakeline.plans.rebuild import load_finished_jobs, rebuild
from stakeline.plans.run import Run
from stakeline.plans.study import Study
from stakeline.session import build_session
from stakeline.settings import Settings
from stakeline.sources.registers import Registers
from stakeline.sources.store import TableStore

__all__ = [
    "Cursor",
    "Registers",
    "Run",
    "Search",
    "Selection",
    "Settings",
    "Study",
    "TableStore",
    "build_session",
    "load_finished_jobs",
    "open_search_index",
    "read_page",
    "rebuild",
    "refresh_publication",
]

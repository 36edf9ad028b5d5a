"""Brute-force Python reference implementation of every query (per-base loops, all-pairs scans, in-memory contigs).

It shares no code with the library. ``ReferenceModel(tables).<query name>()`` returns the expected rows as tuples.
"""

from tests.model.calls import CallQueries
from tests.model.duplicates import DuplicateQueries
from tests.model.files import FileQueries
from tests.model.jobs import JobQueries
from tests.model.reads import ReadQueries
from tests.model.realignment import RealignmentQueries
from tests.model.recalibration import RecalibrationQueries
from tests.model.regions import RegionQueries


class ReferenceModel(
    CallQueries,
    DuplicateQueries,
    FileQueries,
    JobQueries,
    ReadQueries,
    RealignmentQueries,
    RecalibrationQueries,
    RegionQueries,
):
    """Reference implementations of all queries over a single dataset."""

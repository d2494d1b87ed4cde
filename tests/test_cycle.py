"""Tests for the daily cycle: interruption, recovery and output reports."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from showtally.errors import InputError
from showtally.jobs.cycle import run_cycle
from showtally.plans.shares.queries import daily_cycle
from tests.support import rows


def test_cycle_validates_all_inputs_before_writing(chain):
    for path in Path(chain.inputs.path("venue_groups")).glob("*.parquet"):
        pq.write_table(pa.table({"group_code": [1]}), path)
    with pytest.raises(InputError, match="venue_groups"):
        run_cycle(chain.spark, chain.folder, chain.target)
    assert not Path(chain.target).exists()

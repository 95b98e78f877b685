from pathlib import Path

import pytest

from orderloom import plans
from orderloom.errors import InputNotReadyError
from tests.support.checks import text
from tests.support.shop import make_small_shop

STAGES = ["load", "partition", "tune", "query", "report", "snapshot", "validate"]


def test_build_writes_nothing_when_input_is_not_ready(spark, export, target):
    with pytest.raises(InputNotReadyError):
        plans.build_order_warehouse(
            spark, export(**{**make_small_shop(), "shop_customer": []}), target
        )
    assert not Path(target).exists()

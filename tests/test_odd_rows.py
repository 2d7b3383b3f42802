"""Star and serving tables over the odd-rows copy of the inputs (NULLs,
repeated rows, repeated keys).  Jobs that must refuse NULL user ids on plays
are checked for that refusal instead."""

import os

import pytest

from cadenza.operators.quality import NullConstraintError
from cadenza.plans import keyed, serving, warehouse


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder beside the scale folders")
    return path


def test_plays_with_null_user_are_refused(spark, odd):
    with pytest.raises(Exception, match="userId is not a number"):
        keyed.keyed_users(spark, odd).collect()
    with pytest.raises(NullConstraintError):
        warehouse.warehouse_songplays(spark, odd)

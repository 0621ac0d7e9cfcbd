from collections.abc import Iterator

import pytest

from loanstrata.session import with_defaults


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins shuffle, as they would on large tables."""
    with with_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

import pytest

from tests.llm.corpus import uncoalesced


@pytest.fixture
def many_partitions(spark):
    with uncoalesced(spark):
        yield

"""Erasing accounts: the counts, and what the published tables then hold."""

import pytest

from compare import assert_same
from reelstack.plans import erasure as E


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_counts_match_reference_sql(spark, folder_name, sf001, odd):
    folder = {"sf0.01": sf001, "odd": odd}[folder_name]
    assert assert_same(E.erase_closed_accounts(spark, folder), E.ERASE_CLOSED_ACCOUNTS_SQL, folder) == 5

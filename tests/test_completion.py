"""Masters of a partial dump completed from the dump before."""

from __future__ import annotations

import pytest

from palimpsest.plans import completion, topic
from palimpsest.sources import tables
from tests.conftest import data_dir


def stored(spark, lake):
    return [sorted(map(repr, read(spark, lake, completion.WIKI).collect())) for read in (tables.history, tables.links)]


def test_completing_twice_changes_nothing(spark, scratch_dir):
    """The completed masters hold one dump, topics can be ranked on them, and they are complete."""
    base, once, twice = data_dir("odd"), f"{scratch_dir}/once", f"{scratch_dir}/twice"
    result = completion.complete_partial_dump(spark, base, lake_dir=once)
    assert {r.source for r in result.collect()} == {completion.OLD, completion.NEW}
    history, links = stored(spark, once)
    assert history and links and len(set(history)) == len(history) and len(set(links)) == len(links)
    assert topic.top_contributors(spark, once, dump=completion.NEW).count() == 20
    again = completion.complete_partial_dump(spark, once, lake_dir=twice)
    assert {r.source for r in again.collect()} == {completion.NEW}
    assert stored(spark, twice) == [history, links]
    with pytest.raises(ValueError):
        completion.complete_partial_dump(spark, once, lake_dir=once + "/")

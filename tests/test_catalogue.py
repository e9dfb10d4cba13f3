"""SQL over the named views of a topic search."""

from __future__ import annotations

import pytest

from palimpsest.plans import catalogue, topic
from tests.conftest import data_dir

RANKING = """
SELECT c.r_username AS name, c.r_contributor_id AS id, c.r_contributor_ip AS ip, count(*) AS count
FROM (SELECT explode(r_contributor) AS c FROM (
    SELECT p_revisions.r_contributor FROM premier_result
    UNION ALL SELECT p_revisions.r_contributor FROM deuxieme_result
    UNION ALL SELECT p_revisions.r_contributor FROM troisieme_result))
GROUP BY 1, 2, 3"""


@pytest.mark.parametrize("keyword", ["Jazz", "cin_ma", "l'", "' OR '1'='1"])
def test_sql_over_the_views_gives_the_ranking(spark, keyword):
    base = data_dir("sf0.001")
    catalogue.register_views(spark, base, keyword)
    want = topic.top_contributors(spark, base, keyword, k=1_000_000).collect()
    assert sorted(map(tuple, spark.sql(RANKING).collect()), key=str) == sorted(map(tuple, want), key=str)


def test_joins_written_by_hand_give_the_registered_stages(spark):
    catalogue.register_views(spark, data_dir("sf0.001"))
    by_hand = spark.sql("""
        SELECT h.p_id FROM pagesHistory h JOIN pageslink l ON h.p_title = l.dest_title
        JOIN premier_result p ON p.p_id = l.src""").collect()
    stage = spark.sql("SELECT p_id FROM deuxieme_result").collect()
    assert stage and sorted(by_hand) == sorted(stage)

"""Contributor identity and address columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A contributor is the triple (name, id, ip) taken from r_contributor.
# Grouping treats nulls as equal, so all-null contributors form one group.
KEY = ["name", "id", "ip"]


def contributor_fields(struct_col: str = "c") -> list[Column]:
    """(name, id, ip) from a revision's contributor struct."""
    c = F.col(struct_col)
    return [
        c["r_username"].alias("name"),
        c["r_contributor_id"].alias("id"),
        c["r_contributor_ip"].alias("ip"),
    ]


def rank_order(count_col: str = "count") -> list[Column]:
    """Count descending, then name, id and ip ascending with nulls last."""
    return [
        F.col(count_col).desc(),
        F.col("name").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("ip").asc_nulls_last(),
    ]


def ip_prefix(ip) -> Column:
    """Network range of an address.

    IPv4 ``a.b.c.d`` gives ``a.b.c``; IPv6 gives its first four groups,
    upper-cased and joined by ``:``; anything else is returned unchanged.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    v4 = ip.rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$")
    v6 = ip.contains(":")
    upper = F.upper(ip)
    v6_prefix = F.array_join(F.slice(F.split(upper, ":"), 1, 4), ":")
    return (F.when(v4, F.regexp_extract(ip, r"^(\d+\.\d+\.\d+)\.", 1))
             .when(v6, v6_prefix)
             .otherwise(ip))

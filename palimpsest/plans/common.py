"""Small shared pieces of the jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_bots(user_groups: DataFrame, as_of: str = "2026-02-01 00:00:00") -> DataFrame:
    """Distinct ``user_id`` of accounts holding the bot group at ``as_of``
    (a membership without expiry never ends)."""
    expiry = F.col("ug_expiry")
    cutoff = F.lit(as_of).cast(user_groups.schema["ug_expiry"].dataType)
    return (user_groups
            .where((F.col("ug_group") == "bot") & (expiry.isNull() | (expiry > cutoff)))
            .select(F.col("ug_user").alias("user_id"))
            .distinct())


def saved_model(model: PipelineModel, path: str) -> PipelineModel:
    """``model`` saved at ``path`` (an older one is replaced) and read back.

    A model that was just fitted holds its training summary and with it the
    session, which can't be sent to tasks once the session has observed metrics.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)

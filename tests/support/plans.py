"""Helpers for inspecting the query plans Spark would choose for large tables."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from celltally.operators.joins import BROADCAST_LIMIT_SETTING

NO_BROADCASTS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
